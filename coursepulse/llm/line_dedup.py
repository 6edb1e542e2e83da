"""Delete passages that an earlier document, or the same one, already has.

Words are hashed. A phrase is ``PHRASE_WORDS`` words in a row, wherever they start, and
winnowing keeps the phrase with the smallest hash of each ``PHRASE_WORDS`` neighbours. Any
passage of ``2 * PHRASE_WORDS - 1`` words that two places share has such neighbours inside
it, so both keep the same phrase: a repeat of that length is never missed, and its kept
phrases leave no word between them uncovered.

Each kept phrase is joined to its first occurrence. Only where a row of repeated phrases
begins and ends are the words around it compared with those at the first occurrence. The
first occurrence stays; later ones are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.common import let, stored, words

#: Words of a phrase. Repeats of twice as many are found for certain.
PHRASE_WORDS = 25
#: Bits of a phrase's mark that hold its place, so that the first of equal phrases is kept.
PLACE_MASK = (1 << 31) - 1
#: Stands for deleted words while a text is put together; the text's own \x01 is written \x01e meanwhile.
DELETED = "\x01m"


def document_key(doc_id: Column, text: Column) -> Column:
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def over_phrases(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``values`` joined over every ``PHRASE_WORDS`` neighbours: over two, then four, and so on, the last two overlapping."""
    width = 1
    while width < PHRASE_WORDS:
        step = min(width, PHRASE_WORDS - width)
        values = let(values, joined_to_earlier(step, join))
        width += step
    # Both ends reach past the text until here: cutting them off once costs far less than in every step.
    return let(values, lambda v: F.slice(v, F.lit(PHRASE_WORDS), F.greatest(F.size(v) - 2 * (PHRASE_WORDS - 1), F.lit(0))))


def joined_to_earlier(step: int, join: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Join each value to the one ``step`` places before; the result has ``step`` more, and nulls stand for what is missing."""
    missing = F.array_repeat(F.lit(None).cast("long"), step)
    return lambda values: F.zip_with(F.concat(missing, values), values, lambda earlier, value: join(earlier, value))


def kept_phrases(hashes: Column) -> Column:
    """The winnowed phrases of a text's word hashes: an array of (place, phrase)."""

    def winnowed(phrases: Column) -> Column:
        marks = F.transform(phrases, lambda phrase, i: phrase.bitwiseAND(F.lit(~PLACE_MASK)).bitwiseOR(i.cast("long")))
        smallest = let(marks, lambda m: F.when(F.size(m) < PHRASE_WORDS, F.array(F.array_min(m))).otherwise(over_phrases(m, F.least)))
        places = F.transform(F.array_distinct(smallest), lambda mark: mark.bitwiseAND(F.lit(PLACE_MASK)).cast("int"))
        return F.transform(places, lambda place: F.struct(place.alias("place"), F.get(phrases, place).alias("phrase")))

    return let(over_phrases(hashes, F.xxhash64), lambda phrases: F.when(F.size(phrases) > 0, winnowed(phrases)))


def repeated_runs(phrases: DataFrame) -> DataFrame:
    """(doc, first, last) of each unbroken row of phrases that occur earlier, with their first occurrences.

    ``phrases`` should be a stored table. In one text, a phrase doesn't repeat another that it overlaps.
    """
    sources = phrases.groupBy("phrase").agg(F.min(F.struct("doc", "place")).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    apart = (F.col("doc") > F.col("source.doc")) | (F.col("place") >= F.col("source.place") + PHRASE_WORDS)
    later = phrases.join(stored(sources, "phrase_sources"), "phrase").where(apart)
    found = later.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("place", "source"))).alias("found"))
    far = lambda a, b: F.coalesce(b["place"] - a["place"] > PHRASE_WORDS, F.lit(True))
    firsts = F.filter("found", lambda x, i: F.when(i == 0, True).otherwise(far(F.get("found", i - 1), x)))
    lasts = F.filter("found", lambda x, i: far(x, F.get("found", i + 1)))
    return found.select("doc", F.inline(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("first", "last"))


def surroundings(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """(at, before, after): hashes of the words next to the phrase at each place, nearest first."""
    wanted = places.distinct().groupBy(F.col("at.doc").alias("wanted")).agg(F.collect_list("at.place").alias("places"))
    near = let(word_hashes(F.col("text")), lambda h: F.transform("places", lambda p: F.struct(p.alias("place"), words_before(h, p).alias("before"), words_after(h, p).alias("after"))))
    rows = keyed.join(wanted, F.col("doc").eqNullSafe(F.col("wanted"))).select("doc", F.inline(near))
    return rows.select(F.struct("doc", "place").alias("at"), "before", "after").distinct()


def words_before(hashes: Column, place: Column) -> Column:
    start = F.greatest(place - PHRASE_WORDS, F.lit(0))
    return F.reverse(F.slice(hashes, start + 1, place - start))


def words_after(hashes: Column, place: Column) -> Column:
    return F.slice(hashes, place + PHRASE_WORDS + 1, F.lit(PHRASE_WORDS))


def equal_words(a: Column, b: Column) -> Column:
    """How many items two arrays share from their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def without(text: Column, runs: Column) -> Column:
    """(text, removed_lines) of a text without its repeated runs, each extended as far as its words are equal."""

    def hashed(pieces: Column) -> Column:
        return F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece, F.lit(" \t\n\v\f\r"))))

    def extended(pieces: Column) -> Column:
        return F.transform(runs, lambda r: F.struct(
            (r["first"] - equal_words(hashed(words_before(pieces, r["first"])), r["before"])).alias("start"),
            (r["last"] + PHRASE_WORDS + equal_words(hashed(words_after(pieces, r["last"])), r["after"])).alias("end"),
        ))

    def joined(pieces: Column) -> Column:
        return F.replace(F.array_join(pieces, ""), F.lit("\x01"), F.lit("\x01e"))

    def marked(pieces: Column, ranges: Column) -> Column:
        def piece(r: Column, i: Column) -> Column:
            at = F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["end"])
            start = F.greatest(r["start"], at)
            kept = joined(F.slice(pieces, at + 1, start - at))
            return F.concat(kept, F.regexp_replace(F.array_join(F.slice(pieces, start + 1, r["end"] - start), ""), r"[^\x20\x09-\x0D][^\n]*", DELETED))

        rest = F.slice(pieces, F.element_at(ranges, -1)["end"] + 1, F.size(pieces))
        return F.concat(F.array_join(F.transform(ranges, piece), ""), joined(rest))

    def finished(lines: Column) -> Column:
        emptied = lambda line: F.contains(line, F.lit(DELETED)) & ~F.replace(line, F.lit(DELETED), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
        return let(F.filter(lines, lambda line: ~emptied(line)), lambda left: F.struct(
            F.replace(F.replace(F.array_join(left, "\n"), F.lit(DELETED), F.lit("")), F.lit("\x01e"), F.lit("\x01")).alias("text"),
            (F.size(lines) - F.size(left)).cast("long").alias("removed_lines"),
        ))

    indent = F.regexp_extract(text, r"^[\x20\x09-\x0D]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))  # a word and the space after it
    whole = let(pieces, lambda p: let(extended(p), lambda ranges: F.concat(indent, marked(p, ranges))))
    return let(F.split(whole, "\n"), finished)


def drop_repeated_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with later repeats deleted from the text, and ``removed_lines``, the lines deleted whole.

    An input column ``removed_lines`` is replaced. Documents are ordered by id. Every
    repeat of ``2 * PHRASE_WORDS`` words or more is found, also inside lines; shorter ones
    from ``PHRASE_WORDS`` on may be. Blank lines stay. Rows equal in id and text count as
    one document. Null and empty texts stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(document_key(F.col(id_col), text).alias("doc"), text.alias("text"))
    phrases = stored(keyed.select("doc", F.inline(kept_phrases(word_hashes(F.col("text"))))), "phrases")
    runs = stored(repeated_runs(phrases), "repeated_runs")
    around = stored(surroundings(keyed, runs.select(F.col("first.source").alias("at")).union(runs.select("last.source"))), "surroundings")
    # Inside one text, a run begins after the phrase that it repeats.
    room = F.when(F.col("doc") == F.col("first.source.doc"), F.col("first.place") - F.col("first.source.place") - PHRASE_WORDS).otherwise(PHRASE_WORDS)
    sides = (
        runs.join(around.select(F.col("at").alias("first_at"), "before"), F.col("first.source").eqNullSafe(F.col("first_at")))
        .join(around.select(F.col("at").alias("last_at"), "after"), F.col("last.source").eqNullSafe(F.col("last_at")))
        .select("doc", F.struct(F.col("first.place").alias("first"), F.col("last.place").alias("last"), F.slice("before", F.lit(1), room).alias("before"), "after").alias("run"))
    )
    gone = sides.groupBy("doc").agg(F.array_sort(F.collect_set("run")).alias("__runs")).select(F.col("doc.id").alias("__id"), F.col("doc.text").alias("__hash"), "__runs")
    rows = docs.withColumn("__own", F.xxhash64(text)).join(stored(gone, "repeats"), F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__hash")), "left")
    unchanged = F.struct(F.col(text_col).alias("text"), F.lit(0).cast("long").alias("removed_lines"))
    new = rows.withColumn("__new", F.when(F.col("__runs").isNull(), unchanged).otherwise(without(F.col(text_col), F.col("__runs"))))
    return new.withColumns({"removed_lines": F.col("__new.removed_lines"), text_col: F.col("__new.text")}).drop("__own", "__id", "__hash", "__runs", "__new")
