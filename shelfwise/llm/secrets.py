"""Secrets in texts: strong patterns, and weak ones linked by what stands near.

Some strings are secrets by their form alone: a value assigned to a name such
as `password`, a cloud access key, a long hexadecimal string. Others are too
common to report alone: a long random-looking string, an account name, an
address. A leaked credential usually has several of these parts close
together, so a weak part counts only where its complements stand within the
same scope, a stretch of text around it.

All work is done by DataFrame functions; positions are in code points, with
the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialise

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
# kind: (pattern, group whose length counts, least length), in reporting order
BASE = {
    "assign": (f"""{_NAMES}["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
# Weak parts: kind, pattern. A loose secret has 32 or more characters of which
# at least one is a capital, one a small letter and one a digit.
_RUN = "[A-Za-z0-9+/_-]"
WEAK = {
    "secret": f"(?<!{_RUN})(?={_RUN}*?[A-Z])(?={_RUN}*?[a-z])(?={_RUN}*?[0-9]){_RUN}{{32,}}={{0,2}}",
    "identifier": """(?i:client_?id|access_?key_?id|account_?id|user_?name|login)["']?\\x20*[:=]\\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "endpoint": "(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|s3|ftp)://[^\\s\"'<>]{4,}",
}
# Which other parts must stand in scope for a weak part to count.
COMPLEMENTS = {"secret": ["identifier"], "identifier": ["secret"], "endpoint": ["identifier", "secret"]}
# What the strong kinds are in a credential.
_ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}

_SPANS = "array<struct<start:int,end:int,kind:string>>"
_ORDER = [*BASE, *WEAK]


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All non-overlapping matches from left to right whose `group` has at
    least `least` characters."""
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.transform(
        F.arrays_zip(whole.alias("whole"), F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"), counted.alias("counted")),
        lambda m: F.struct(
            F.char_length(m["gap"]).alias("gap"), F.char_length(m["whole"]).alias("size"), F.char_length(m["counted"]).alias("counted")
        ),
    )
    state = f"struct<at:int,spans:{_SPANS}>"

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + m["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(m["counted"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")).cast(state)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    return F.when(text.rlike(pattern), F.aggregate(sizes, none, add, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak ones of `parts` (row, start, end, kind) whose complements all
    start at most `scope` characters before or after them.

    An interval join over cells of `scope` characters: each cell is summed up
    to its first and last part of each role, which decides about any part in
    this cell or the next, so parts crowded in one text make no pairs.
    """
    role = F.coalesce(*[F.when(F.col("kind") == k, F.lit(r)) for k, r in _ROLE.items()], "kind")
    placed = parts.withColumn("role", role).withColumn("cell", F.floor(F.col("start") / scope))
    cells = placed.where(F.col("role") != "endpoint").groupBy("row", "cell", "role").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    near = cells.select(
        "row", F.col("role").alias("other"), "first", "last", F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)).alias("cell")
    )
    weak = placed.where(F.col("kind").isin(*WEAK))
    meets = weak.join(near, ["row", "cell"]).where(
        (F.col("other") != F.col("role")) & (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    )
    found = meets.groupBy("row", "start", "end", "kind").agg(F.collect_set("other").alias("others"))
    complete = [
        (F.col("kind") == k) & F.forall(F.array(*map(F.lit, needed)), lambda x: F.array_contains("others", x))
        for k, needed in COMPLEMENTS.items()
    ]
    return found.where(complete[0] | complete[1] | complete[2])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 300) -> DataFrame:
    """(id_col, base, linked) of every row: two arrays of (start, end, kind),
    sorted; `base` has the strong spans, `linked` the weak ones that count.

    A null text is empty. Rows are told apart by themselves, so null or
    repeated ids do no harm, and equal texts get equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[_spans(text, k, *v) for k, v in BASE.items()])
    weak = F.concat(*[_spans(text, k, v) for k, v in WEAK.items()])
    found = docs.select(F.col(id_col), base.alias("base"), weak.alias("weak")).select(
        F.monotonically_increasing_id().alias("row"), id_col, "base",
        F.filter("weak", lambda w: ~F.exists("base", lambda b: (b["start"] <= w["start"]) & (b["end"] >= w["end"]))).alias("weak"),
    )
    found = materialise(found, "secrets")
    parts = found.where(F.size("weak") > 0).select("row", F.inline(F.concat("base", "weak")))
    linked = _linked(parts, scope).groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))
    return found.join(linked, "row", "left").select(
        id_col, F.array_sort("base").alias("base"), F.array_sort(F.coalesce("linked", F.array().cast(_SPANS))).alias("linked")
    )


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, _ORDER))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    )
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many strong spans of each kind, a digest of them, and
    all spans as text."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE), F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "linked")).alias("spans"),
    )
