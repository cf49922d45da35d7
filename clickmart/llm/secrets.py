"""Finding secrets by fixed patterns and by how random a string looks.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Other long strings are judged by two first-order Markov
models over characters, one of random strings and one of ordinary identifiers:
a string is reported when its log-likelihood ratio favours the random model
clearly. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.llm.text import some_rows

ASSIGNED = (r"""(?:(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
WORD = r"[A-Za-z][a-z]+[0-9]?"
KINDS = ("assign", "access", "hex", "random")
SAMPLE = 20_000
MIN_RATIO = 25.0


def random_samples(spark: SparkSession, n: int = SAMPLE) -> DataFrame:
    """(value, random): strings of random hexadecimal, base-64 and upper-case characters."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    upper = F.translate(F.upper(F.base64(F.unhex(digest))), "+/=", "XYZ")
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, digest).when(F.col("id") % 3 == 1, F.base64(F.unhex(digest)))
        .otherwise(upper).alias("value"), F.lit(True).alias("random"))


def identifier_samples(df: DataFrame, text_col: str = "text", n: int = SAMPLE) -> DataFrame:
    """(value, random): ordinary strings, made of the corpus's words as programs write them.

    Neighbouring words are joined to paths, some with numbers, names with hyphens or underscores, constants and
    class names. ``n`` of them at most, picked by a hash among those of about ``n / 4`` random texts.
    """
    words = some_rows(df, n // 4).select(F.regexp_extract_all(
        F.col(text_col).cast("string"), F.lit(WORD), F.lit(0)).alias("words"))

    def joined(start: Column, i: Column) -> Column:
        part = F.slice("words", start, F.lit(3))
        names = F.transform(part, F.initcap)
        number = F.pmod(F.xxhash64(start, F.get(part, F.lit(1))), F.lit(3000)).cast("string")
        ways = [F.concat(F.lit("/"), F.array_join(part, "/")), F.array_join(part, "-"),
                F.array_join(F.array_insert(part, 2, number), "/"),
                F.array_join(part, "_"), F.upper(F.array_join(part, "_")), F.array_join(names, "")]
        return F.get(F.array(*ways), F.pmod(F.xxhash64(start, i, F.get(part, F.lit(0))), F.lit(len(ways)))
                     .cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(3))
    values = words.filter(F.size("words") > 0).select(F.explode(F.transform(starts, joined)).alias("value"))
    return (values.withColumn("place", F.xxhash64("value", F.monotonically_increasing_id()))
            .orderBy("place").limit(n).select("value", F.lit(False).alias("random")))


def codes(value: Column) -> Column:
    """ASCII codes of the characters, 0 for any other character."""
    return F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)),
                       lambda c: F.when(F.ascii(c) < 128, F.ascii(c)).otherwise(F.lit(0)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random to ordinary for each pair of ASCII codes.

    ``samples`` has (value, random). Unseen pairs are smoothed, so either class
    may be missing.
    """
    code = codes(F.col("value"))
    pairs = (samples.select("random", code.alias("c"))
             .select("random", F.explode(F.arrays_zip(
                 F.col("c").alias("a"), F.slice("c", 2, F.greatest(F.size("c"), F.lit(1)))
                 .alias("b"))).alias("p"))
             .filter("p.a is not null and p.b is not null")
             .groupBy("random", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n")))
    seen: dict[tuple[bool, int, int], int] = {(r.random, r.a, r.b): r.n for r in pairs.collect()}
    before: dict[tuple[bool, int], int] = {}
    after: dict[tuple[bool, int], int] = {}
    size = {True: 0, False: 0}
    for (random, a, b), n in seen.items():
        before[random, a] = before.get((random, a), 0) + n
        after[random, b] = after.get((random, b), 0) + n
        size[random] += n

    def chance(random: bool, a: int, b: int) -> float:
        """Of ``b`` after ``a``; where ``a`` is rare, mostly of ``b`` anywhere."""
        anywhere = (after.get((random, b), 0) + 0.5) / (size[random] + 64)
        return ((seen.get((random, a, b), 0) + 8 * anywhere) / (before.get((random, a), 0) + 8))

    return [math.log(chance(True, a, b) / chance(False, a, b))
            for a in range(128) for b in range(128)]


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """Sum of the model's ratios over the pairs of characters of ``value``."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in model)), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        codes(value), start,
        lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(
            s["last"] >= 0, F.element_at(table, s["last"] * 128 + c + 1)).otherwise(0.0))
            .alias("sum")),
        lambda s: s["sum"])


def find_secrets(df: DataFrame, model: list[float], id_col: str = "doc_id",
                 text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """For every row: (id, spans), where spans are (kind, start, end) by start.

    ``start`` and ``end`` count characters. ``assign`` spans reach from the name to
    the end of the value, which has 12 characters or more; ``random`` ones are
    strings that the model finds random and no other span overlaps. NULL and empty
    texts have no spans; repeated rows each get their row; other columns are
    ignored.
    """
    patterns = (ASSIGNED, ACCESS, HEXADECIMAL, CANDIDATE)
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("row", "id", "text", *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found{k}")
        for k, p in enumerate(patterns)])
    rows = rows.select("row", "id", *[f"found{k}" for k in range(4)], *[
        F.when(F.size(f"found{k}") > 0, F.split("text", p, -1)).alias(f"between{k}")
        for k, p in enumerate(patterns)])
    part = lambda k: F.transform(f"found{k}", lambda m, i: F.struct(
        F.lit(k).alias("kind"), i.alias("i"), m.alias("value"),
        F.char_length(F.get(f"between{k}", i)).alias("before")))
    parts = rows.select("row", "id", F.explode_outer(F.concat(*map(part, range(4)))).alias("m"))
    parts = parts.select("row", "id", "m.*")
    each = Window.partitionBy("row", "kind").orderBy("i")
    secret = (F.when(F.col("kind") == 0,
                     F.char_length(F.regexp_extract("value", ASSIGNED, 1)) >= 12)
              .when(F.col("kind") == 3, likelihood_ratio(F.col("value"), model) >= min_ratio)
              .otherwise(F.col("kind").isNotNull()))
    size = F.char_length("value")
    spans = parts.select("row", "id", "kind", secret.alias("secret"),
                         (F.sum(F.col("before") + size).over(each) - size).alias("start"),
                         F.sum(F.col("before") + size).over(each).alias("end"))
    fixed = F.col("secret") & (F.col("kind") < 3)
    order = Window.partitionBy("row").orderBy("start", "kind")
    earlier = F.max(F.when(fixed, F.col("end"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(fixed, F.col("start"))).over(
        Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
        .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("row", "id", "kind", "start", "end", "secret",
                         earlier.alias("earlier"), later.alias("later"))
    # A pattern's span that starts with a candidate sorts before it, by its kind.
    clear = ((F.col("kind") < 3) | (F.coalesce(F.col("earlier") <= F.col("start"), F.lit(True))
                                    & F.coalesce(F.col("later") >= F.col("end"), F.lit(True))))
    kept = F.when(F.col("secret") & clear, F.struct("start", "kind", "end"))
    names = F.array(*map(F.lit, KINDS))
    return (spans.groupBy("row", "id").agg(F.sort_array(F.collect_list(kept)).alias("spans"))
            .select(F.col("id").alias(id_col), F.transform("spans", lambda s: F.struct(
                F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                s["end"].alias("end"))).alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
