"""Credentials in texts, told apart by who owns them.

Patterns give candidate spans. The hash of each candidate's value is counted
over the whole corpus by distinct documents and distinct owners: a value that
several owners publish, or that stands in many different documents, is a widely
copied example; one that a single owner uses in a few places looks live, provided that it looks
like a credential at all: words and code beside "password" do not. Random-looking
strings without a known form become findings only when they are owner-specific.
Secret values themselves are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import light, staged

# (kind, pattern, group that holds the value, least length of the value)
BASE_KINDS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
OPAQUE = ("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = (*BASE_KINDS, OPAQUE)
MASK = "[SECRET]"
# Access keys have a form of their own; any other live value mixes letters and digits.
_LIVE_LOOKING = "(?s)(?=.*[0-9])(?=.*[A-Za-z])"


def _hits(text: Column, number: int) -> Column:
    """Each match as kind, order, characters since the match before, length, value length and value hash."""
    _, pattern, group, least = KINDS[number]
    if number == 2:
        # Runs too short to count are left out early; the longer ones are the same runs.
        pattern = pattern.replace("+", f"{{{least},}}")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    looks = F.transform(
        values,
        lambda v: (F.length(v) >= least) & (v.rlike("(?s)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])") if number == 3 else F.lit(True)),
    )
    zipped = F.arrays_zip(
        F.transform(whole, lambda x: F.length(x)).alias("size"),
        F.transform(gaps, lambda x: F.length(x)).alias("gap"),
        F.transform(values, lambda x: F.length(x)).alias("value_size"),
        F.transform(values, lambda x: F.xxhash64(F.lit("secret"), x)).alias("value"),
        looks.alias("counts"),
        F.transform(values, lambda v: F.lit(True) if number == 1 else v.rlike(_LIVE_LOOKING)).alias("shaped"),
    )
    found = F.transform(
        zipped,
        lambda x, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("nth"),
            x["size"].alias("size"),
            x["gap"].alias("gap"),
            x["value_size"].alias("value_size"),
            x["value"].alias("value"),
            x["counts"].alias("counts"),
            x["shaped"].alias("shaped"),
        ),
    )
    # Few texts have a match; the others are searched once.
    return F.when(text.rlike(pattern), found)


def candidate_spans(docs: DataFrame, id_column: str, text_column: str, owner_column: str) -> DataFrame:
    """All candidates with their places in code points, ends exclusive."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.col(owner_column).cast("string").alias("owner"),
        F.monotonically_increasing_id().alias("row"),
        F.flatten(F.array_compact(F.array(*[_hits(text, k) for k in range(len(KINDS))]))).alias("hits"),
    )
    hits = rows.select("id", "text_hash", "owner", "row", F.inline("hits"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return hits.withColumn("end", end).filter("counts").select(
        "id",
        "text_hash",
        "owner",
        "kind",
        (F.col("end") - F.col("size")).alias("start"),
        "end",
        (F.col("end") - F.col("value_size")).alias("value_start"),
        "value",
        "shaped",
    )


def owner_frequency(candidates: DataFrame) -> DataFrame:
    """(value, repositories, owners): in how many different documents, of how many owners, a value occurs.

    Each level is a plain aggregate of the one below, so a value that a third
    of all documents share is already reduced before it is shuffled. Documents
    without an owner count as one owner together. Copies of a text count as one
    document of their owner, so a live secret is not taken for an example
    because its page was copied.
    """
    by_document = candidates.select("value", "owner", "text_hash").distinct()
    by_owner = by_document.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(
        F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    example_owners: int = 3,
    example_documents: int = 10,
) -> DataFrame:
    """Every row of ``docs`` with ``secrets``, its spans in order of start and kind.

    A span has ``start``, ``kind`` (its place in ``KINDS``), ``end``,
    ``value_start`` and ``live``: false if the value is a word or otherwise
    does not look like a credential, if ``example_owners`` or more owners use
    it, or if ``example_documents`` or more different documents hold it. Spans
    of known kinds are always listed; opaque strings only if live. Null and
    empty texts have an empty list. Repeated rows are each returned with their
    spans. An input column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    candidates = staged(candidate_spans(docs, id_column, text_column, owner_column), "secret-candidates")
    live = F.col("shaped") & (F.col("owners") < example_owners) & (F.col("repositories") < example_documents)
    spans = (
        candidates.join(owner_frequency(candidates), on="value")
        .filter(live | (F.col("kind") < len(BASE_KINDS)))
        .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "kind", "end", "value_start", live.alias("live")))
            ).alias("secrets")
        )
    )
    spans = staged(spans, "secret-spans")
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__own_hash") == F.col("__text_hash"))
    none = F.array().cast(spans.schema["secrets"].dataType)
    return (
        docs.withColumn("__own_hash", F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
        .join(light(spans, array="secrets"), same, "left")
        .withColumn("secrets", F.coalesce("secrets", none))
        .drop("__id", "__text_hash", "__own_hash")
    )


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def mask_secrets(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the values of live secrets by a mask; widely copied examples stay. Drops ``secrets``."""
    live = F.sort_array(
        F.transform(
            F.filter("secrets", lambda s: s["live"]),
            lambda s: F.struct(s["value_start"].alias("a"), s["end"].alias("b")),
        )
    )
    text = F.col(text_column)

    def fold(done: Column, span: Column) -> Column:
        fresh = span["a"] >= done["upto"]
        before = F.substring(text, (done["upto"] + 1).cast("int"), (span["a"] - done["upto"]).cast("int"))
        return F.struct(
            F.greatest(done["upto"], span["b"]).alias("upto"),
            F.when(fresh, F.concat(done["out"], before, F.lit(MASK))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit("").alias("out"))
    masked = F.aggregate(
        live, start, fold, lambda x: F.concat(x["out"], F.substring(text, (x["upto"] + 1).cast("int"), F.length(text)))
    )
    some = F.exists("secrets", lambda s: s["live"])
    return found.withColumn(text_column, F.when(some, masked).otherwise(text)).drop("secrets")
