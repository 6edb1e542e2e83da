"""Corpus operators against plain Python versions, on made-up documents with odd rows."""

from __future__ import annotations

import collections
import os
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import exact_dedup, html_text, line_dedup, near_dup, packing, quality_rules, shards, site_quality, source_mix, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def new_index(spark):
    return exact_dedup.DigestIndex(spark, tempfile.mkdtemp(prefix="digests-") + "/index", buckets=4)


def test_figures_equal_plain_counts(documents):
    figures = quality_rules.text_figures(F.col("text"))
    for row in documents.select("text", *[c.alias(n) for n, c in figures.items()]).collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_echo_words"] == sum(a == b for a, b in zip(words, words[1:]))


def test_rule_order_never_changes_the_verdict(documents, no_documents):
    figures = quality_rules.text_figures(F.col("text"))
    one = quality_rules.first_rejection(list(quality_rules.RULES), figures).isNull()
    other = quality_rules.first_rejection(list(quality_rules.RULES[::-1]), figures).isNull()
    assert documents.where(one != other).count() == 0
    assert quality_rules.apply_rules(no_documents, "text").count() == 0
    kept = texts_of(quality_rules.apply_rules(documents, "text").where("rejected_by is null"))
    assert kept and all(len(WORD.findall(t)) >= 20 for t in kept.values())


def test_exact_dedup_keeps_one_row_per_text_and_remembers_it(spark, documents, repeated, no_documents):
    index = new_index(spark)
    groups = collections.defaultdict(list)
    for i, text in texts_of(documents).items():
        groups[text or ""].append(i)
    for row in index.add(documents, "doc_id", "text").collect():
        own = next(ids for ids in groups.values() if row["id"] in ids)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["id"] == max(own))
    assert index.add(documents, "doc_id", "text").where("kept").count() == 0
    assert exact_dedup.drop_copies(repeated, new_index(spark), "doc_id", "text").count() == 3
    assert exact_dedup.drop_copies(no_documents, new_index(spark), "doc_id", "text").columns == no_documents.columns


def test_repeated_delivery_is_decided_as_the_first_time(spark, documents):
    index = new_index(spark)
    index.add(documents.where("doc_id < 30"), "doc_id", "text", "monday")
    answer = lambda: sorted(map(tuple, index.add(documents, "doc_id", "text", "tuesday").select("id", "keep_id", "kept").collect()))
    first = answer()
    indexed = index.read().count()
    assert answer() == first and index.read().count() == indexed
    assert {i for i, _, kept in first if kept} and not any(kept for i, _, kept in first if i < 30)


def test_index_is_not_shuffled(spark, documents):
    index = new_index(spark)
    index.add(documents, "doc_id", "text")
    groups = documents.select(exact_dedup.text_digest(F.col("text")).alias("digest")).distinct()
    plan = index.match(groups)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    index_side = plan[plan.rindex("Sort ["):]
    assert "FileScan" in index_side and "Exchange" not in index_side


def smallest_reachable(sets, threshold):
    """The smallest id that each id reaches over similar pairs, by comparing all pairs."""
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= round(100 * threshold) * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("shingle,threshold", [(3, 0.9), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(documents, shingle, threshold):
    sets = {i: near_dup.shingle_set(near_dup.text_words(t), shingle) for i, t in texts_of(documents).items()}
    component = smallest_reachable(sets, threshold)
    got = near_dup.near_duplicates(documents, "doc_id", "text", shingle, threshold).collect()
    assert {r["id"]: r["component_id"] for r in got} == component
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_a_family_in_which_only_some_pairs_are_similar(spark):
    """Made-up copies of one text, each with a few words changed, so that pairs lie on both sides of the threshold."""
    rng = np.random.default_rng(4)
    texts = []
    for i in range(150):
        words = [f"w{k}" for k in range(200)]
        for place in rng.choice(200, rng.integers(2, 9), replace=False):
            words[place] = f"x{i}y{place}"
        texts.append(" ".join(words))
    sets = {i: near_dup.shingle_set(near_dup.text_words(t), 5) for i, t in enumerate(texts)}
    got = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "doc_id", "text").collect()
    expected = smallest_reachable(sets, 0.8)
    assert 1 < len(set(expected.values())) < 150
    assert {r["id"]: r["component_id"] for r in got} == expected


def test_equal_cells_find_every_similar_pair():
    """Sets that differ by as much as the threshold allows always share a cell."""
    rng = np.random.default_rng(5)
    for threshold in (0.8, 0.9):
        for size in (5, 9, 10, 40, 300, 2000):
            for _ in range(20):
                base = rng.integers(0, 2**63, size, dtype=np.uint64)
                swapped = int((1 - threshold) / (1 + threshold) * size)
                for other in (np.concatenate([base[swapped:], rng.integers(0, 2**63, swapped, dtype=np.uint64)]), base[: int(np.ceil(threshold * size))]):
                    if len(other) and set(other) != set(base):
                        assert set(near_dup.cell_keys(np.unique(base), threshold)) & set(near_dup.cell_keys(np.unique(other), threshold))


def test_wide_parity_bits_reject_only_distant_pairs(spark):
    """Long sets whose sketches have equal and different widths, some just similar enough."""
    rng = np.random.default_rng(8)
    rows, pairs, similar = [], [], set()
    for size in (900, 1500, 2048, 2100, 2300, 5000):
        base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        others = [base[: int(np.ceil(0.8 * size))], np.concatenate([base[size // 10 :], rng.integers(0, 2**63, size // 10, dtype=np.uint64)])]
        unrelated = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        first = len(rows)
        for hashes in (base, *others, unrelated):
            wide = near_dup.wide_parity_bits(np.unique(hashes))
            rows.append((len(rows), len(np.unique(hashes)), None if wide is None else wide.tolist()))
        pairs += [(first, first + k) for k in (1, 2, 3)]
        similar |= {(first, first + 1), (first, first + 2)}
    facts = spark.createDataFrame(rows, "id bigint, n_shingles bigint, wide array<bigint>")
    kept = {tuple(r) for r in near_dup.without_distant(spark.createDataFrame(pairs, "a bigint, b bigint"), facts, 0.8).collect()}
    assert kept == similar | {(0, 3)}  # sets of up to 1,024 have no wide bits


def test_near_duplicates_of_odd_rows(repeated, no_documents):
    got = [(r["id"], r["component_id"]) for r in near_dup.near_duplicates(repeated, "doc_id", "text").collect()]
    assert sorted(got, key=str) == [(1, 1)] * 3 + [(None, None)] * 2
    assert near_dup.drop_near_copies(no_documents, "doc_id", "text").count() == 0


def test_mix_meets_targets(documents, repeated, no_documents):
    rows = source_mix.plan_mix(documents, "doc_id", "text", "source").collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = (r["target"], r["source_size"])
    assert abs(sum(t for t, _ in target.values()) - 1.5 * sum(s for _, s in target.values())) < 1e-6
    assert all(t <= 2 * s and abs(taken[k] - t) <= source_mix.BLOCK_WORDS for k, (t, s) in target.items())
    mixed = source_mix.mix_documents(documents, "doc_id", "text", "source")
    assert mixed.columns == documents.columns
    copies = collections.Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert copies == {(r["doc_id"], r["text"]): n for r in rows if (n := r["passes"] + (0 < r["size"] <= 2 * r["part"]))}
    assert source_mix.plan_mix(repeated, "doc_id", "text", "source").count() == 5
    assert source_mix.mix_documents(no_documents, "doc_id", "text", "source").count() == 0


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 1330.0, "d": 970.0}
    seats = collections.Counter(s for _, s in sorted(((-v / (2 * k + 1), s) for s, v in votes.items() for k in range(200)))[:100])
    got = source_mix.apportion(spark.createDataFrame([(0, s, v) for s, v in votes.items()], "shard int, source string, votes double"), block_words=100)
    assert {r["source"]: r["blocks"] for r in got.collect()} == seats


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_give_back_every_document(documents, repeated, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up special tokens and marks test the word-wise lookup.
    extra = documents.limit(1).select(F.lit(999).cast("bigint").alias("doc_id"), F.lit("<|endoftext|> <|ENDOFTEXT|> Don't, x.y?! É. été ... \xa0a 12.5%").alias("text"))
    docs = documents.select("doc_id", "text").union(extra)
    pieces = packing.pack_documents(docs, "doc_id", "text", path, longest=256).collect()
    found = collections.defaultdict(dict)
    for p in pieces:
        assert p["length"] <= 256 and p["length"] & (p["length"] - 1) == 0 and len(p["ids"]) == 4 * p["length"]
        found[p["doc_id"]][p["start"]] = bytes(p["ids"])
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for i, text in texts_of(docs).items():
        ids = np.frombuffer(b"".join(v for _, v in sorted(found[i].items())), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(repeated, "doc_id", "text", path).where("doc_id = 1 and start = 0").count() == 3
    assert packing.pack_documents(no_documents, "doc_id", "text", path).count() == 0


def test_length_buckets_hold_one_length_each(spark):
    pieces = spark.createDataFrame([(1, 4), (1, 2), (2, 4)], "doc_id bigint, length bigint")
    path = tempfile.mkdtemp(prefix="pieces-") + "/buckets"
    packing.write_length_buckets(pieces, path)
    assert sorted(name for name in os.listdir(path) if "=" in name) == ["length=2", "length=4"]
    assert spark.read.parquet(path + "/length=4").count() == 2


def test_shards_have_near_equal_bytes(spark, repeated, no_documents):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), (F.col("id") * 7919 % 1000).alias("n_chars"), F.lit("old").alias("shard"))
    sizes = shards.shard_documents(docs, "doc_id", F.col("n_chars") + 1, ["source"], ["n_chars"], shards=7).groupBy("shard").agg(F.sum(F.col("n_chars") + 1)).collect()
    assert sorted(r[0] for r in sizes) == list(range(7))
    assert max(r[1] for r in sizes) < 1.03 * min(r[1] for r in sizes)
    assert shards.shard_documents(repeated, "doc_id", F.lit(1), ["source"], ["n_chars"], target_bytes=2).count() == 5
    assert shards.shard_documents(no_documents, "doc_id", F.lit(1), ["source"], ["n_chars"], shards=8).count() == 0


def test_repeated_passages_go_and_other_words_stay(documents, repeated, no_documents):
    before = texts_of(documents)
    after = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(documents, "doc_id", "text").collect()}
    passage = next(t for t in before.values() if t and t.count("\n") == 2 and len(t.split()) == 110).split("\n")[1]
    assert sum(passage in (t or "") for t, _ in after.values()) == 1
    short, long = set(), set()
    for i in sorted(before):
        words = WORD.findall(before[i] or "")
        may, must = set(), set()
        for size, seen, covered in ((25, short, may), (50, long, must)):
            first = {}
            for k in range(len(words) - size + 1):
                run = tuple(words[k : k + size])
                if run in seen or k - first.setdefault(run, k) >= size:
                    covered.update(range(k, k + size))
            seen.update(first)
        left = WORD.findall(after[i][0] or "")
        assert len(words) - len(may) <= len(left) <= len(words) - len(must)
        rest = iter(left)
        assert all(word in rest for k, word in enumerate(words) if k not in may)
        if not may:
            assert after[i] == (before[i], 0)
    assert line_dedup.drop_repeated_lines(repeated, "doc_id", "text").count() == 5
    assert line_dedup.drop_repeated_lines(no_documents, "doc_id", "text").count() == 0


def test_neighbours_are_joined_without_copies_of_the_text_at_every_step(spark):
    rows = [[(k * 7919) % 1009 for k in range(n)] for n in (0, 1, 24, 25, 26, 60)]
    least = line_dedup.over_phrases(F.col("v"), F.least)
    got = spark.createDataFrame([(r,) for r in rows], "v array<bigint>").select("v", least.alias("least")).collect()
    assert all(r["least"] == [min(r["v"][k : k + 25]) for k in range(len(r["v"]) - 24)] for r in got) and len(got) == len(rows)
    assert str(least).count("slice(") == 1


def test_a_repeat_inside_lines_goes_and_the_lines_around_it_stay(spark):
    passage = [f"p{k}" for k in range(53)]
    texts = ["start " + " ".join(passage) + " end", "  own \x01words " + " ".join(passage[:20]) + "\n" + " ".join(passage[20:40]) + "\n\n" + " ".join(passage[40:]) + " go on\nlast"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(docs, "doc_id", "text").collect()}
    assert got == {0: (texts[0], 0), 1: ("  own \x01words \n\ngo on\nlast", 1)}


def test_surrogates_keep_form_identity_and_distinctness(spark, documents, no_documents):
    # Made-up personal data.
    texts = ["Write to jo.doe@mail.example.com or +1 (555) 010-7788, card 4111 1111 1111 1111.", "Again jo.doe@mail.example.com at 10.1.2.3.", "Mrs Anna Berger met Paul Berger.", "Ms Berger left in 2024 with 12,500 items.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(docs, "doc_id", "text", b"key").collect()}
    for secret in ("jo.doe", "7788", "4111", "10.1.2.3", "Berger", "Anna"):
        assert not any(secret in (t or "") for t in got.values())
    mail = re.search(r"\S+@\S+", got[0])[0]
    assert mail in got[1] and re.fullmatch(r"[a-z]{2}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com", mail)
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[0])[0]
    assert surrogates.with_check_digit(card) == card
    first, last = re.match(r"Mrs (\w+) (\w+) met", got[2]).groups()
    assert first in surrogates.FIRST_NAMES["latin_female"] and got[2].endswith(f" {last}.") and got[3] == f"Ms {last} left in 2024 with 12,500 items."
    assert got[4] is None and got[5] == ""
    same = surrogates.replace_entities(documents, "doc_id", "text", b"key").where("n_replaced = 0")
    assert texts_of(same) == texts_of(documents)
    assert surrogates.replace_entities(no_documents, "doc_id", "text", b"key").count() == 0


def test_every_mention_of_a_name_gets_its_surrogate(spark):
    # Made-up people.
    texts = ["Dr Jones called. Jones left, and Jones's dog too. Jonestown stayed.", "When Katherine Jones came, Katherine sang."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = texts_of(surrogates.replace_entities(docs, "doc_id", "text", b"key"))
    name = re.match(r"Dr (\w+) called", got[0])[1]
    assert name != "Jones" and got[0] == f"Dr {name} called. {name} left, and {name}'s dog too. Jonestown stayed."
    first = re.match(r"When (\w+) ", got[1])[1]
    assert first != "Katherine" and first in surrogates.FIRST_NAMES["latin_female"] and got[1] == f"When {first} {name} came, {first} sang."


def test_one_value_in_several_notations_has_one_surrogate(spark):
    """Made-up numbers and addresses, each written in several ways."""
    written = [
        ["+1 555 123 4567", "+15551234567", "(555) 123-4567", "555.123.4567", "555-123-4567"],
        ["4539 1488 0343 6467", "4539148803436467", "4539-1488-0343-6467"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["Jo.Bloggs@Example.org", "jo.bloggs@example.org"],
    ]
    rows = [(i, f"write to {value} soon") for i, value in enumerate(v for own in written for v in own)]
    got = texts_of(surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text", b"key"))
    bare = lambda text: re.sub(r"[^a-z0-9]", "", text.lower().removeprefix("write to ").removesuffix(" soon"))
    at = 0
    for own in written:
        new = [got[at + i].removeprefix("write to ").removesuffix(" soon") for i in range(len(own))]
        assert all(re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) and bare(a) != bare(b) for a, b in zip(new, own))
        assert len({bare(value)[-10:] for value in new}) == 1
        at += len(own)


def test_colliding_surrogates_are_told_apart(spark):
    values = spark.range(3000).select(F.lit("ssn").alias("kind"), F.format_string("%04d", "id").alias("value"))
    made = surrogates.distinct_surrogates(values.limit(300), b"key").toPandas()
    assert made["surrogate"].is_unique and made["attempt"].max() > 0 and not set(made["surrogate"]) & set(made["value"])


def test_site_quality_on_held_out_documents(spark, no_documents):
    """Noise is told from prose; a text in doubt follows its site."""
    rows = [(i, ("word%d text " % i) * 2 + " ".join(f"w{i}x{k}" for k in range(40)) + (" $$ ## %%" * 20 if i % 4 == 0 else ""), "s%d" % (i % 5), None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    got = site_quality.site_quality(docs, labels, "doc_id", "text", "source", "lang", "quality").where("id >= 200").collect()
    assert sum(r["kept"] == (r["id"] % 4 > 0) for r in got) >= 0.98 * len(got)
    assert site_quality.site_quality(no_documents, labels, "doc_id", "text", "source", "lang", "quality").count() == 0
    assert site_quality.site_quality(docs, labels.limit(0), "doc_id", "text", "source", "lang", "quality").count() == 400


@pytest.mark.parametrize(
    "source,text",
    [
        (None, None),
        ("", ""),
        ("a < b &amp; c", "a < b & c"),
        ("<p>one<p>two <b>bold</b><br>next", "one\n\ntwo bold\nnext"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>Name<th>Age<tr><td>Jo<td>9</table>", "Name  Age\nJo    9"),
        ("<head><title>t</title><style>.ad{display:none}</style></head><div class='x ad'>no</div><p hidden>no</p><script>var t='</p>'</script>yes", "yes"),
        ("<style>@media print{.a{display:none}} @media (max-width:600px){.b{display:none}} @media screen and (min-width:50em){.c{color:red;display:none}} .d{display:none}</style>"
         "<p class=a>a<p class=b>b<p class=c>c<p class=d>d", "a\n\nb"),
        ("<style media=print>.a{display:none}</style><style>/* } */ @media not print{.b{display:none}}</style><p class=a>a<p class=b>b", "a"),
        ("<table><tr><div>text</div><div>more</div><td>a</td></tr></table>", "text\nmore\na"),
        ("<pre>a  b\n c</pre>", "a  b\n c"),
        ("<div>" * 5000 + "deep", "deep"),
        ("</p><!-- never closed", ""),
        ("<style>.nav{display:none} @media(min-width:768px){.nav{display:block}} .x{display:none!important} .x{display:block} .y{display:none} .y{visibility:visible}</style>"
         "<p class=nav>menu<p class=x>x<p class=y>y", "menu"),
        ("<p title=don't>one</p><p title='a>b'>two</p><p title=\"it's\">three", "one\n\ntwo\n\nthree"),
        ("<table><tr><th colspan=2>Name<th>Age<tr><td>Jo<td>Smith<td>9<tr><td colspan='900'>all of it and more</table>", "Name       Age\nJo  Smith  9\nall of it and more"),
        ("text <a b", "text <a b"),
    ],
)
def test_visible_text(source, text):
    assert html_text.visible_text(source) == text


@pytest.mark.parametrize("unclosed", ["<a ", '<a b="', "<a b='x\" ", "< "])
def test_broken_pages_take_no_longer(unclosed):
    start = time.perf_counter()
    assert html_text.visible_text("before" + unclosed * 100_000).startswith("before")
    assert time.perf_counter() - start < 1
