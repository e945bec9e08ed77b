"""Repeated lines across a corpus: of equal and nearly equal lines, the first
one stays.

Lines are nearly equal if few edits turn one into the other: one word replaced,
added or left out for every five words of the longer line.

Lines of up to nine words may be one edit apart. They are found by their deletion
neighbourhood: a line's variants are the line itself and the line without each
one of its words. Two lines within one edit always have a variant in common, so a
join on hashed variants finds them without comparing lines with each other.

Longer lines may be more edits apart, and have too many variants. They are joined
on their rarest words: of the rarest words of one line, more than the edits
allowed, some must stand among the rarest of the other, near the same place. The
join also compares 128 bits per line, which each edit changes little and which
tell most unlike lines apart before any pair is moved. Only the pairs left are
compared by their edit distance. A phrase that many lines have in common makes no
pairs, as its words aren't rare.

All work is done by DataFrame functions. Exact copies are summed up by the
digest of their words, and texts are read again only for lines that are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import may_be_in, unused
from shelfwise.session import materialise

LEAST_WORDS = 5  # one word in five: lines are at least 80 % equal
MOST_SHORT = 9  # words of lines that may be one edit apart
BUCKETS = 1 << 18  # in which words are counted, to tell rare ones


def _words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\r\f\x0b")), r"[ \t\r\f\x0b]+")


def _hashes(words: Column) -> Column:
    """A hash per word. Its first four bits are lower for longer words, which are
    rarer, so that these come first among words that seem equally common."""
    short = lambda w: F.shiftleft((15 - F.least(F.length(w), F.lit(15))).cast("long"), 60)
    return F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 4) + short(w))


def _halves(words: Column) -> Column:
    """Hashes of the halves that a line shares with any line one edit away. The
    shorter line of such a pair sets where the halves end."""
    n = F.size(words)
    start = lambda k: F.xxhash64(F.lit(0), F.slice(words, F.lit(1), k))
    end = lambda k: F.xxhash64(F.lit(1), F.slice(words, n - k + 1, k))
    half = lambda x: F.floor(x / 2).cast("int")
    both = F.array(start(half(n)), end(n - half(n)), start(half(n - 1)), end(n - 1 - half(n - 1)))
    return F.when(n > LEAST_WORDS, F.array_distinct(both)).when(n == LEAST_WORDS, F.slice(both, 1, 2)).otherwise(
        F.array().cast("array<bigint>")
    )


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, at, row): the variants of every line, of (row, words). `at` is
    0 for the whole line and n for the line without word n.

    A variant is the XOR of its words' hashes, each taken with the word's place
    in the variant, so one pass over a line's words yields all of them.
    """
    words = lines.repartition("row").select("row", F.posexplode("words").alias("at", "word"))
    hashed = words.select("row", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    line = Window.partitionBy("row")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    xor = lambda column, rows: F.coalesce(F.bit_xor(column).over(rows), F.lit(0))
    # Words after the gap move up by one place. Summing to the end is done by
    # taking what comes before away from the whole.
    found = hashed.select(
        "row", "at", "here", "moved", xor("here", before).alias("kept"), xor("moved", before).alias("passed"), xor("moved", line).alias("all")
    )
    moved_up = F.col("all").bitwiseXOR(F.col("passed")).bitwiseXOR(F.col("moved"))
    without = found.select(F.col("kept").bitwiseXOR(moved_up).alias("variant"), (F.col("at") + 1).alias("at"), "row")
    last = lines.select("row", F.aggregate(F.transform("words", lambda w, i: F.xxhash64(w, i)), F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h)).alias("variant"))
    return without.union(last.select("variant", F.lit(0), "row"))


def _one_edit(left: Column, right: Column) -> Column:
    """Whether one word replaced, added or left out makes the two word lists
    equal: what they share at the start and at the end must cover all but one
    word of the longer one."""
    long = F.greatest(F.size(left), F.size(right))
    same = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    same_back = F.zip_with(F.reverse(left), F.reverse(right), lambda x, y: F.coalesce(x == y, F.lit(False)))
    run = lambda flags: F.coalesce(F.nullif(F.array_position(flags, F.lit(False)), F.lit(0)) - 1, F.size(flags))
    return (F.abs(F.size(left) - F.size(right)) <= 1) & (run(same) + run(same_back) >= long - 1)


def _near_copies(lines: DataFrame) -> DataFrame:
    """The rows of `lines`, of (row, words), that have an earlier one within one
    edit. A smaller row number is an earlier line."""
    variants = _variants(lines)
    # Equal variants relate a line to those that have one word more, and lines
    # that lack the same word to each other. Of each the earliest stands for
    # all, so many alike lines make no pairs.
    text, place = Window.partitionBy("variant"), Window.partitionBy("variant", "at")
    whole, gap = F.when(F.col("at") == 0, F.col("row")), F.when(F.col("at") > 0, F.col("row"))
    met = variants.select(
        "row", "at", F.min(whole).over(text).alias("whole"), F.min(gap).over(text).alias("longer"), F.min(gap).over(place).alias("replaced")
    )
    others = F.when(F.col("at") == 0, F.array("longer")).otherwise(F.array("whole", "replaced"))
    found = met.select("row", F.explode(others).alias("other")).where(F.col("other") < F.col("row")).distinct()
    theirs = lines.select(F.col("row").alias("other"), F.col("words").alias("theirs"))
    return found.join(lines, "row").join(theirs, "other").where(_one_edit(F.col("words"), F.col("theirs"))).select("row").distinct()


def _commonness(docs: DataFrame) -> Column:
    """How common the words of a bucket are, as an array of `BUCKETS` small numbers.
    It only sets the order in which words count as rare; any order gives the
    same result."""
    words = docs.select(F.explode(F.split("text", r"[ \t\r\f\x0b\n]+")).alias("word"))
    counts = words.groupBy(F.shiftrightunsigned(F.xxhash64("word"), 4).bitwiseAND(BUCKETS - 1).alias("at")).count()
    level = dict(counts.select("at", F.round(F.log2("count")).cast("int")).collect())
    return F.from_json(F.lit(str([level.get(i, 0) for i in range(BUCKETS)])), "array<int>")


def _rarest(hashes: Column, common: Column) -> Column:
    """The rarest words of a line: more than its edits may take away. Each is one
    number: how common it is, 36 bits of its hash, and its place in the last 16
    bits."""

    def ranked(h: Column, i: Column) -> Column:
        level = F.get(common, h.bitwiseAND(BUCKETS - 1).cast("int")).cast("long")
        word = F.shiftrightunsigned(h, 28).bitwiseAND(F.lit((1 << 36) - 1))
        return F.shiftleft(level, 52) + F.shiftleft(word, 16) + F.least(i, F.lit(65_535))

    return F.slice(F.sort_array(F.transform(hashes, ranked)), F.lit(1), F.floor(F.size(hashes) / 5).cast("int") + _kept(F.size(hashes)))


def _kept(n: Column) -> Column:
    """How many of a line's rarest words any nearly equal line has, too. One is
    enough for most; parities tell less about long lines, so those must share more."""
    return F.greatest(F.floor(n / 25).cast("int") - 2, F.lit(1))


def _parities(hashes: Column) -> list[Column]:
    """128 bits for a line: each tells whether an odd number of its words has that
    number. An edit changes two of them at most; in unlike lines, half differ."""
    odd = lambda words: F.aggregate(words, F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))))
    low = lambda h: h.bitwiseAND(64) == 0
    return [odd(F.filter(hashes, low)).alias("p"), odd(F.filter(hashes, lambda h: ~low(h))).alias("q")]


def _as_characters(words: Column, seed: int) -> Column:
    """One character per word, by a hash, so that the edit distance of texts is
    that of the words."""
    character = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), w), F.lit(1_000_000)) + 65_536), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, character), "")), "UTF-32")


def _meeting(one: DataFrame, other: DataFrame, least: Column) -> DataFrame:
    """(id, no, other_id, other_no, apart): lines and earlier ones that share at
    least `least` of their rare words near the same place, and whose parities differ
    in no more bits than the edits allow. The tables are aliased l and s and hold
    (key, at, n, id, no, p, q). Lines of l with a negative n are left out."""
    edits = F.expr("greatest(l.n, abs(s.n)) div 5")
    apart = F.expr("bit_count(l.p ^ s.p) + bit_count(l.q ^ s.q)")
    # What edits move before a word and after it adds up to all of them at most.
    moved = F.abs(F.col("l.at") - F.col("s.at")) + F.abs(F.col("l.n") - F.col("l.at") - F.abs("s.n") + F.col("s.at"))
    sooner = F.expr("l.n > 0 AND (s.id < l.id OR s.id <=> l.id AND s.no < l.no OR s.id IS NULL AND l.id IS NOT NULL)")
    near = F.when(apart <= 2 * edits, F.when(moved <= edits, sooner))
    met = one.alias("l").join(other.hint("shuffle_hash").alias("s"), (F.col("l.key") == F.col("s.key")) & near)
    pairs = met.groupBy("l.id", "l.no", F.col("s.id").alias("other_id"), F.col("s.no").alias("other_no"))
    found = pairs.agg(F.count(F.lit(1)).alias("shared"), F.first(least).alias("least"), F.first(apart).alias("apart"))
    return found.where("shared >= least").drop("shared", "least")


def _alike(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): digests of the first lines of `pairs` that are nearly equal to the
    other one."""
    pairs = materialise(pairs, "lines")
    ends = pairs.select("id", "no").union(pairs.select("other_id", "other_no")).distinct()
    texts = materialise(_texts_at(ends, docs), "lines")
    named = lambda end: texts.select(*[F.col(c).alias(f"{end}{c}") for c in texts.columns])
    on = lambda end: F.col(f"{end}id").eqNullSafe(F.col(f"_{end}id")) & (F.col(f"{end}no") == F.col(f"_{end}no"))
    theirs = named("other_").withColumnsRenamed({"other_id": "_other_id", "other_no": "_other_no"})
    both = pairs.join(named("").withColumnsRenamed({"id": "_id", "no": "_no"}), on("")).join(theirs, on("other_"))
    most = F.floor(F.greatest(F.size("words"), F.size("other_words")) / 5).cast("int")
    # Two hashes, as words with equal characters would hide an edit.
    within = lambda seed: F.call_function("levenshtein", _as_characters(F.col("words"), seed), _as_characters(F.col("other_words"), seed), most) >= 0
    return both.where(within(1) & within(2)).select("a", "b").distinct()


def _far_copies(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): digests of the lines that have a nearly equal earlier one, if one of
    the two has ten words or more. `lines` is (id, no, n, a, b, rare)."""
    lines = lines.where(F.size("rare") > 0)
    words = lambda rows, rare: rows.select("id", "no", "n", "p", "q", F.explode(rare).alias("x")).select(
        F.shiftrightunsigned("x", 16).alias("key"), F.col("x").bitwiseAND(65_535).cast("int").alias("at"), "n", "id", "no", "p", "q"
    )
    # Most of a large group of copies are like its first line. They are found
    # first, by the commonest of their rare words, so that not all of the group is
    # compared with all.
    few = words(lines, F.slice("rare", -F.least(F.size("rare"), F.lit(4)), F.lit(4)))
    first = few.groupBy("key").agg(F.min(F.struct("id", "no", "n", "at", "p", "q")).alias("f")).select("key", "f.*")
    likely = _meeting(few, first, F.least(_kept(F.least("l.n", "s.n")), F.lit(2))).groupBy("id", "no")
    likely = likely.agg(F.min_by(F.struct("other_id", "other_no"), "apart").alias("other"))
    easy = materialise(_alike(likely.select("id", "no", "other.*"), docs), "lines")

    # Lines whose copy is known need no other one, but others may be copies of them.
    # A sign marks them, so that both sides of the join are the same table.
    marked = lines.join(easy.withColumn("known", F.lit(True)), ["a", "b"], "left")
    rest = words(marked.withColumn("n", F.when(F.col("known").isNull(), F.col("n")).otherwise(-F.col("n"))), F.col("rare"))
    return easy.union(_alike(_meeting(rest, rest, _kept(F.least("l.n", F.abs("s.n")))).drop("apart"), docs))


def first_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept): for each text the places, from 0, of the lines that stay.

    A line goes if an earlier one is equal or, if both have at least 5 words,
    within one edit for every 5 words of the longer one. Earlier means a smaller id (null first), then a smaller
    place. Words are told apart by white space and case. Blank lines are not in
    the result. Rows that repeat an id and a text are one document; of rows
    with one id and different texts, equal lines at equal places all stay.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    lines = lines.where(F.btrim("line", F.lit(" \t\r\f\x0b")) != "").select("id", "no", _words(F.col("line")).alias("words"))
    lines = lines.select("id", "no", F.size("words").alias("n"), _hashes(F.col("words")).alias("hashes"))
    short, none = F.col("n") <= MOST_SHORT, F.array().cast("array<bigint>")
    hashed = lines.select(
        "id", "no", "n", *_digests(F.col("hashes")),
        F.when(short, _halves(F.col("hashes"))).otherwise(none).alias("halves"),
        F.when(F.col("n") >= MOST_SHORT - 1, _rarest(F.col("hashes"), _commonness(docs))).otherwise(none).alias("rare"),
        *_parities(F.col("hashes")),
    )
    first = F.min(F.struct("id", "no")).alias("first")
    distinct = materialise(hashed.groupBy("a", "b", "n", "halves", "rare", "p", "q").agg(first), "lines")

    halves = distinct.select("a", F.explode("halves").alias("half"))
    ends = halves.groupBy("half").agg(F.min("a").alias("x"), F.max("a").alias("y")).where("x <> y").select("half")
    shared = halves.join(ends, "half").select("a").distinct()
    # Sorted, so that the number given to each line keeps their order.
    chosen = distinct.select("first.*", "a", "b").join(shared, "a", "left_semi").orderBy("id", "no")
    chosen = materialise(chosen.withColumn("row", F.monotonically_increasing_id()), "lines")
    texts = _texts_at(chosen.select("id", "no"), docs).select("a", "b", "words").dropDuplicates(["a", "b"])
    near = materialise(chosen.join(texts, ["a", "b"]).select("row", "words"), "lines")
    short_copies = chosen.join(_near_copies(near), "row", "left_semi").select("a", "b")
    copies = short_copies.union(_far_copies(distinct.select("first.*", "n", "a", "b", "rare", "p", "q"), docs))
    kept = distinct.select("first", "a", "b").join(copies, ["a", "b"], "left_anti")
    return kept.groupBy(F.col("first.id").alias("id")).agg(F.array_sort(F.collect_set("first.no")).alias("kept"))


def _digests(hashes: Column) -> list[Column]:
    """128 bits for a line, from the hashes of its words."""
    return [F.xxhash64(hashes).alias("a"), F.xxhash64(F.lit(1), hashes).alias("b")]


def _texts_at(places: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, no, words, a, b) of the lines at `places` (id, no; distinct), read from
    the documents again. Only documents that may hold one are moved. Rows that
    repeat an id may give several lines."""
    of_text = places.groupBy(F.col("id").alias("_id")).agg(F.collect_list("no").alias("places"))
    pages, page, may_hold = may_be_in(places.select("id"), F.col("id"))
    texts = docs.join(F.broadcast(pages), page == F.col("_page")).where(may_hold).select("id", "text")
    texts = texts.join(of_text.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")))
    found = texts.select("id", F.split("text", "\n").alias("lines"), F.explode("places").alias("no"))
    found = found.select("id", "no", _words(F.get("lines", F.col("no"))).alias("words")).where("words is not null")
    return found.select("id", "no", "words", *_digests(_hashes(F.col("words"))))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs`, all columns, without the lines that `first_lines` leaves out;
    blank lines stay where they are. A document none of whose lines is new goes;
    one that had no words from the start stays."""
    key, places = unused(docs, "first_id"), unused(docs, "kept")
    kept = first_lines(docs, id_col, text_col).select(F.col("id").alias(key), F.col("kept").alias(places))
    joined = docs.join(kept.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col(key)), "left")
    lines = F.split(text_col, "\n")
    blank = lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")) == ""
    blanks = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: blank(F.get(lines, i)))
    stay = F.when(F.exists(lines, blank), F.array_sort(F.array_union(places, blanks))).otherwise(F.col(places))
    wordless = F.col(text_col).isNull() | F.forall(lines, blank)
    text = F.when(wordless, F.col(text_col)).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    joined = joined.where(wordless | F.col(places).isNotNull())
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
