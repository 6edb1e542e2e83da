"""Replace personal data and secrets by surrogates that keep the text usable.

A surrogate depends on a secret key and the value alone, so one person, number or
address has the same surrogate in every document. It keeps the value's form: digits
stay digits, letters keep their case and script, card numbers keep a valid check
digit, addresses stay valid, and a first name becomes one of the same gender.

All values of the corpus are gathered once to see whether two share a surrogate or a
surrogate is another person's real value. Such a value gets its next surrogate, until
all are distinct. Texts are then rewritten where they lie.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import stored

# First names by script and gender. A name is replaced by another of its own list.
FIRST_NAMES = {
    "latin_female": """
        Abigail Adele Adriana Agnes Aisha Alexandra Alice Alicia Alina Alison Amanda Amelia Amina Amy Ana Anastasia Andrea Angela Angelika Anita Anja
        Anke Ann Anna Anne Annette Annika Antonia Astrid Audrey Aurora Barbara Beatrice Beatriz Bettina Beverly Birgit Brenda Brigitte Camila Camille
        Carla Carmen Carol Carolina Caroline Catherine Cecilia Chantal Charlotte Cheryl Chiara Chloe Christina Christine Claire Clara Claudia
        Concepción Cristina Cynthia Daniela Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothy Edith Elena Eleanor Elisa Elisabeth Elizabeth
        Ella Ellen Elsa Emilia Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Franziska Françoise Frieda Gabriela Gabriele Geneviève Gertrud
        Gisela Gloria Greta Guadalupe Hannah Heather Heidi Heike Helen Helena Helga Hélène Ines Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana
        Jane Janet Janice Jennifer Jessica Joan Joanna Josefina Joyce Juana Judith Julia Juliana Julie Karen Karin Katharina Katherine Kathleen
        Kathryn Katja Katrin Kelly Kimberly Kristin Laura Lauren Léa Lena Leonie Linda Lisa Lorena Louise Lucia Lucía Lucy Luisa Magdalena Manon
        Manuela Margaret Margarita María Maria Marie Marina Marion Marta Martha Martina Mary Megan Melanie Melissa Mercedes Mia Michelle Miriam Monica
        Monika Monique Nadia Nancy Natalia Natalie Nathalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa Ruth
        Sabine Sabrina Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie
        Tamara Tanja Teresa Theresa Ulrike Ursula Valentina Valeria Valérie Vanessa Vera Verónica Veronica Victoria Virginia Wendy Ximena Yolanda
        Yvonne Zoe
    """.split(),
    "latin_male": """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfred Alfredo Ali Andreas Andrés Andrew André Angelo Anthony
        Antoine Antonio Arnold Arthur Arturo Benjamin Bernard Bernd Brandon Brian Bruce Bruno Carl Carlos Charles Christian Christoph Christopher
        Claude Craig Daniel David Dennis Diego Dieter Dietmar Dirk Donald Douglas Edgar Eduardo Edward Emil Emmanuel Enrique Eric Erik Ernst Ethan
        Eugene Felix Fernando Florian Francesco Francis Francisco François Franz Fred Frédéric Friedrich Fritz Gabriel Gary Geoffrey Georg George
        Gérard Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Guillermo Günter Gustavo Hans Harold Harry Hassan Heinrich Heinz Helmut Henri Henry
        Herbert Hermann Holger Horst Howard Hugo Ian Ignacio Ivan Jack Jacob Jacques Jaime James Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme
        Jesús Joachim Joe Joel Johann Johannes John Jonas Jonathan Jorge José Jose Joseph Joshua Juan Julien Jürgen Justin Kai Karl Keith Kenneth
        Kevin Klaus Kurt Larry Lars Laurent Lawrence Leon Leonard Leonardo Liam Louis Luca Lucas Luis Lukas Manfred Manuel Marc Marcel Marco Marcus
        Mario Markus Martin Marvin Matteo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas
        Nikolaus Noah Norbert Olaf Oliver Olivier Omar Oscar Oskar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael
        Rainer Ralf Ralph Ramón Raúl Raymond Reinhard René Ricardo Richard Robert Roberto Roger Roland Rolf Ronald Rudolf Ryan Salvador Samuel Scott
        Sean Sebastian Sergio Simon Stefan Stephen Steven Sven Theodor Thierry Thomas Thorsten Tim Timothy Tobias Tom Udo Ulrich Uwe Victor Vincent
        Walter Werner William Wolfgang Xavier Yves Zachary
    """.split(),
    "cyrillic_female": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета
        Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся
        Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
    """.split(),
    "cyrillic_male": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
        Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел
        Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав
    """.split(),
}
# Titles that announce a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sra Г-н Г-жа".split()
# Syllables of invented surnames by script.
SYLLABLES = {
    "latin": "ba bel bor da den dor fa fen gar hal ka kel lan lin mar mel mon nor pel ran rel ros sal sen tal tor val ven wil zan".split(),
    "cyrillic": "ба бел бор да ден дор ка кел лан лин мар мел мон нор пел ран рел рос сал сен тал тор вал вен зан".split(),
}
#: Country calling codes of two digits.
TWO_DIGIT_CODES = "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
GENDER_OF = {name: kind for kind, names in FIRST_NAMES.items() for name in names}

EMAIL = re.compile(r"[\w.+%-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+")
#: A stretch that may hold a number of the kinds below; most texts have few.
NUMERIC = re.compile(r"[+(\d][\d ().+-]{5,}\d")
NUMBERS = re.compile(
    r"(?<![\w.])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})|(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3})|(?P<ssn>\d{3}-\d{2}-\d{4})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}([-.])\d{3}\5\d{4}))(?!\w|\.\d)"
)
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
SECRET = re.compile(
    r"""(?i:api[_-]?key|token|secret|password|passwd|pwd)["']?\s*[=:]\s*["']?(?P<value>[^\s"']{8,})"""
    r"|(?<!\w)(?P<plain>AKIA[0-9A-Z]{16}|sk-[A-Za-z0-9_-]{20,}|gh[pousr]_[A-Za-z0-9]{30,}|[0-9a-f]{32,64})(?!\w)"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<block>.*?)-----END [A-Z ]*PRIVATE KEY-----", re.S
)
NAME = re.compile(
    rf"(?<!\w)(?:{'|'.join(TITLES)})\.? (?P<a>[^\W\d_a-zа-я]\w+)(?: (?P<b>[^\W\d_a-zа-я]\w+))?(?!\w)"
)
#: Two capitalised words; a name if the first is a first name. The search skips to the initials of first names.
FULL_NAME = re.compile(rf"(?P<first>[{''.join(sorted({name[0] for name in GENDER_OF}))}](?<!\w.)[^\W\d_]+)(?= (?P<last>[^\W\d_a-zа-я][^\W\d_]+)(?!\w))")
WHOLE_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Entity:
    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> list[Entity]:
    """Personal data and secrets in order of place; where two overlap, the longer one counts."""
    found = []

    def add(match: re.Match, group: int | str, kind: str) -> None:
        found.append(Entity(match.start(group), match.end(group), kind, match[group]))

    if "@" in text:
        for m in EMAIL.finditer(text):
            add(m, 0, "email")
    for stretch in NUMERIC.finditer(text):
        for m in NUMBERS.finditer(text, max(0, stretch.start() - 1), min(len(text), stretch.end() + 1)):
            if m.lastgroup != "ip" or all(int(part) < 256 for part in m[0].split(".")):
                add(m, 0, m.lastgroup or "phone")
    for m in IBAN.finditer(text):
        add(m, 0, "iban")
    for m in SECRET.finditer(text):
        add(m, next(g for g in ("value", "plain", "block") if m[g] is not None), "secret")
    for m in NAME.finditer(text) if any(title in text for title in TITLES) else ():
        for group in ("a", "b"):
            if m[group]:
                add(m, group, GENDER_OF.get(m[group], "surname"))
    for m in FULL_NAME.finditer(text):
        if m["first"] in GENDER_OF:
            add(m, "first", GENDER_OF[m["first"]])
            add(m, "last", GENDER_OF.get(m["last"], "surname"))
    names = {e.value: e.kind for e in found if e.kind == "surname" or e.kind in FIRST_NAMES}
    if names:  # each further mention, with or without a title
        found += [Entity(m.start(), m.end(), names[m[0]], m[0]) for m in WHOLE_WORD.finditer(text) if m[0] in names]
    kept: list[Entity] = []
    for e in sorted(found, key=lambda e: (e.start, -e.end)):
        if not kept or e.start >= kept[-1].end:
            kept.append(e)
        elif e.end - e.start > kept[-1].end - kept[-1].start:
            kept[-1] = e
    return kept


def country_code(number: str) -> str:
    """The country code of an international number: one digit, two of those given out in pairs, or three."""
    digits = re.sub(r"\D", "", number)
    return digits[: 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3]


def same_value(kind: str, value: str) -> str:
    """One form for all notations of a value, without separators and differences in case that mean nothing."""
    if kind == "email":
        return value.lower()
    if kind == "phone":  # numbers without a country code are written as in North America
        return ("+" if value.startswith("+") else "+1") + re.sub(r"\D", "", value)
    return re.sub(r"[ -]", "", value) if kind in ("card", "iban") else value


class Generator:
    """Surrogates under one secret key. ``attempt`` numbers the surrogates of a value."""

    def __init__(self, key: bytes):
        self.key = key
        self.cycles: dict[str, dict[str, str]] = {}  # by kind, the first name that follows each

    def numbers(self, *parts: str) -> Iterator[int]:
        """Bytes that only the key's holder can foretell."""
        block = 0
        while True:
            yield from hashlib.blake2b("\0".join((*parts, str(block))).encode("utf-8", "surrogatepass"), key=self.key).digest()
            block += 1

    def surrogate(self, kind: str, value: str, attempt: int = 0) -> str:
        if kind in FIRST_NAMES and attempt == 0:
            if kind not in self.cycles:
                names = sorted(FIRST_NAMES[kind], key=lambda name: hashlib.blake2b(name.encode(), key=self.key).digest())
                self.cycles[kind] = dict(zip(names, names[1:] + names[:1]))
            return self.cycles[kind][value]  # a cycle through the list: distinct, and never the name itself
        draw = self.numbers(kind, same_value(kind, value), str(attempt))
        if kind in FIRST_NAMES or kind == "surname":
            parts = SYLLABLES["cyrillic" if re.search("[а-яА-Я]", value) else "latin"]
            made = "".join(parts[next(draw) % len(parts)] for _ in range(4))
            return made.upper() if value.isupper() else made.capitalize()
        if kind == "ip":
            return str(ipaddress.IPv4Address(bytes([1 + next(draw) % 223, next(draw), next(draw), 1 + next(draw) % 254])))
        if kind == "email":
            local, _, domain = value.rpartition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.like(local, draw)}@{self.like(host, self.numbers('domain', host.lower()))}.{top}"
        if kind == "phone" and value.startswith("+"):
            code = len(country_code(value)) + 1
            return value[:code] + self.like(value[code:], draw)
        made = self.like(value, draw)
        if kind == "iban":
            return value[:2] + made[2:]
        return with_check_digit(made) if kind == "card" and with_check_digit(value) == value else made

    @staticmethod
    def like(value: str, draw: Iterator[int]) -> str:
        """Each digit by a digit and each letter by one of its case and script; hex stays hex, other characters stay."""
        letters = "abcdef" if re.fullmatch(r"[0-9a-f]+", value.lower()) else "abcdefghijklmnopqrstuvwxyz"

        def one(c: str) -> str:
            if c.isdigit():
                return str(next(draw) % 10)
            if not c.isalpha():
                return c
            own = "абвгдежзиклмнопрстуфхцчшэюя" if "а" <= c.lower() <= "я" else letters
            new = own[next(draw) % len(own)]
            return new.upper() if c.isupper() else new

        return "".join(map(one, value))


def with_check_digit(number: str) -> str:
    """The number with its last digit set so that the Luhn sum is a multiple of 10."""
    digits = [int(c) for c in number if c.isdigit()]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits[:-1])))
    return number[:-1] + str(-total % 10)


def corpus_entities(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, kind, value) of every entity in every text, each value in one form for all its notations."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, e.kind, same_value(e.kind, e.value)) for i, t in zip(batch["id"], batch["text"]) if t for e in find_entities(t)]
            yield pd.DataFrame(rows, columns=["id", "kind", "value"]).astype({"id": batch["id"].dtype})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(detect, f"id {id_type}, kind string, value string")


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt, surrogate) with no surrogate used twice or equal to a real value.

    Of values that collide, the smallest keeps its surrogate.
    """

    @F.pandas_udf("string")
    def made(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        own = Generator(key)
        return pd.Series([own.surrogate(*row) for row in zip(kind, value, attempt)], dtype=object)

    group = F.when(F.col("kind").isin(*FIRST_NAMES), "surname").otherwise(F.col("kind"))  # names of all kinds share one space
    current = stored(values.select("kind", "value", F.lit(0).alias("attempt")).withColumn("surrogate", made("kind", "value", "attempt")), "surrogates")
    real = values.select(group.alias("space"), F.col("value").alias("surrogate")).distinct()
    real = real.where(~F.col("surrogate").isin(*GENDER_OF))  # names of the lists stand for each other
    while True:
        taken = current.withColumn("space", group)
        shared = taken.groupBy("space", "surrogate").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        losers = taken.join(shared, ["space", "surrogate"]).where("value <> first").select("kind", "value")
        losers = stored(losers.union(taken.join(real, ["space", "surrogate"], "left_semi").select("kind", "value")).distinct(), "colliding")
        if losers.isEmpty():
            return current
        again = current.join(losers.withColumn("again", F.lit(1)), ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
        kept = again.where("again is null").select("kind", "value", "attempt", "surrogate")
        changed = again.where("again = 1").select("kind", "value", "attempt").withColumn("surrogate", made("kind", "value", "attempt"))
        current = stored(kept.union(changed), "surrogates")


def replace_entities(docs: DataFrame, id_col: str, text_col: str, key: bytes) -> DataFrame:
    """``docs`` with surrogates in the text and ``n_replaced``, the number of values replaced.

    An input column ``n_replaced`` is replaced. Texts without personal data, null and
    empty texts stay as they are. Rows with the same id are rewritten alike.
    """
    entities = stored(corpus_entities(docs, id_col, text_col), "entities")
    later = distinct_surrogates(entities.select("kind", "value").distinct(), key).where("attempt > 0").select("kind", "value", "attempt")
    pair = F.struct(F.concat_ws(":", "kind", "value").alias("k"), F.col("attempt").alias("v"))
    special = entities.join(later, ["kind", "value"]).groupBy(F.col("id").alias("__id")).agg(F.map_from_entries(F.collect_set(pair)).alias("__attempts"))

    @F.pandas_udf("text string, n bigint")
    def rewritten(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = Generator(key)
        for texts, attempts in batches:
            out = []
            for text, tries in zip(texts, attempts):
                found = find_entities(text) if text else []
                parts, at = [], 0
                for e in found:
                    parts += [text[at : e.start], own.surrogate(e.kind, e.value, (tries or {}).get(f"{e.kind}:{same_value(e.kind, e.value)}", 0))]
                    at = e.end
                out.append(("".join(parts) + text[at:] if found else text, len(found)))
            yield pd.DataFrame(out, columns=["text", "n"])

    joined = docs.join(stored(special, "attempts"), F.col(id_col).eqNullSafe(F.col("__id")), "left")
    columns = {text_col: F.col("__new.text"), "n_replaced": F.col("__new.n")}
    return joined.withColumn("__new", rewritten(F.col(text_col), F.col("__attempts"))).withColumns(columns).drop("__id", "__attempts", "__new")
