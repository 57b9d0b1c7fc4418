"""Find secrets in texts: known patterns, and strings that look random.

Assignments of passwords and tokens, cloud access keys and long hexadecimal
strings are found by pattern.  Further strings are found by a battery of
randomness tests on every unbroken string of 20 or more key characters:

* the encoding is inferred from the characters (hexadecimal, also in groups with
  hyphens, base32, or the classes of characters that occur) and its alphabet
  tested for uniform use (chi-squared);
* neighbouring characters must be uncorrelated (lag-one serial correlation);
* the number of runs of one character class must be far above that of words,
  names and paths, where classes seldom change; this test gives the p-value.

The p-values of all strings of the corpus go through the Benjamini-Hochberg
procedure, apart for short, medium and long strings, so that many short ones do
not hide a long key.  Everything is DataFrame and SQL functions.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlogkit.session import stage
from adlogkit.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
#: An access key is AKIA and 16 characters or more; a shorter one is no match.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Share of false discoveries accepted among the strings reported as random.
FALSE_DISCOVERIES = 0.001
#: How often the character class changes between neighbours in ordinary strings.
CLASS_CHANGES = 0.08
#: Deviations from uniform, uncorrelated characters that a random string may show.
MAX_DEVIATION = 4.0
MASK = "[secret]"


def _located(text: str, pattern: str, found: str) -> str:
    """SQL for [(start, end, match)] of a pattern; ``found`` has the matches.

    The text between matches comes from ``split``, so lengths add up to places.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"""
    CASE WHEN size({found}) > 0 THEN aggregate(
      zip_with(split({text}, '{quoted}', -1), {found}, (gap, hit) -> named_struct('gap', gap, 'hit', hit)),
      named_struct('at', 0, 'spans', CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, hit: STRING>>)),
      (a, x) -> named_struct(
        'at', a.at + char_length(x.gap) + coalesce(char_length(x.hit), 0),
        'spans', CASE WHEN x.hit IS NULL THEN a.spans ELSE concat(a.spans, array(named_struct(
          'start', a.at + char_length(x.gap),
          'end', a.at + char_length(x.gap) + char_length(x.hit),
          'hit', x.hit))) END),
      a -> a.spans) ELSE CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, hit: STRING>>) END"""


#: Size of the alphabet that the string s seems to be written in.
_ALPHABET = """CASE WHEN s RLIKE '^([0-9a-f]+|[0-9A-F]+)$' THEN 16 WHEN s RLIKE '^([a-z]+|[A-Z]+)$' THEN 26
  WHEN s RLIKE '^([a-z2-7]+|[A-Z2-7]+)$' THEN 32 ELSE IF(s RLIKE '[a-z]', 26, 0) + IF(s RLIKE '[A-Z]', 26, 0)
  + IF(s RLIKE '[0-9]', 10, 0) + IF(s RLIKE '[^A-Za-z0-9]', 2, 0) END"""

#: Hexadecimal digits in groups, such as a UUID; tested without the hyphens.
_GROUPED = "^([0-9a-f]{4}[0-9a-f-]*|[0-9A-F]{4}[0-9A-F-]*)$"

#: Share of neighbours in s whose class (small, capital, digit, sign) differs.
_CHANGES = "(char_length(regexp_replace(s, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+', '.')) - 1.0) / (char_length(s) - 1)"

#: Deviation of the chi-squared statistic of s from its mean under uniform use of k characters.
_UNEVEN = """(k / char_length(s) * aggregate(array_distinct(split(s, '')), 0D,
    (a, c) -> a + power(char_length(s) - char_length(replace(s, c, '')), 2)) - char_length(s) - (k - 1)) / sqrt(2D * (k - 1))"""

#: Lag-one serial correlation of the character codes of s, in standard deviations.
_SERIAL = """abs(aggregate(zip_with(slice(v, 1, size(v) - 1), slice(v, 2, size(v) - 1), (x, y) -> x * y), 0D, (a, x) -> a + x)
    / greatest(aggregate(v, 0D, (a, x) -> a + x * x), 1e-9)) * sqrt(size(v))"""


def _bind(name: str, value: str, body: str) -> str:
    """SQL that works out ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _evidence(hit: str) -> str:
    """SQL for -log10 of the p-value that an ordinary string changes class so often.

    It is 0 for a string that fails the tests for uniform and uncorrelated
    characters.  The p-value is the Chernoff bound of the binomial tail.
    """
    q = CLASS_CHANGES
    tail = f"f * ln(f / {q}) + CASE WHEN f < 1 THEN (1 - f) * ln((1 - f) / {1 - q}) ELSE 0 END"
    codes = "transform(split(s, ''), c -> CAST(ascii(c) AS DOUBLE))"
    centred = _bind("w", codes, "transform(w, x -> x - aggregate(w, 0D, (a, y) -> a + y) / size(w))")
    random = f"{_bind('k', _ALPHABET, _UNEVEN)} < {MAX_DEVIATION} AND {_bind('v', centred, _SERIAL)} < {MAX_DEVIATION}"
    body = _bind("f", f"CAST({_CHANGES} AS DOUBLE)", f"CASE WHEN f > {q} AND {random} THEN (char_length(s) - 1) * ({tail}) / ln(10D) ELSE 0D END")
    return _bind("s", f"IF({hit} RLIKE '{_GROUPED}', replace({hit}, '-', ''), {hit})", body)


def _length_class(length: Column) -> Column:
    return F.when(length < 32, 0).when(length < 64, 1).otherwise(2)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The given rows with ``_base`` and ``_tested`` added.

    ``_base`` lists the pattern spans as (start, kind, end) in order; ``_tested``
    the other long strings as (start, end, evidence) that overlap none of them.
    """
    d = docs.withColumn("_t", F.coalesce(F.col(text_col), F.lit("")))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": CANDIDATE}
    d = d.select("*", *(F.regexp_extract_all("_t", F.lit(p), F.lit(0)).alias(f"_m_{k}") for k, p in patterns.items()))
    d = d.select(*docs.columns, *(F.expr(_located("_t", p, f"_m_{k}")).alias(f"_{k}") for k, p in patterns.items()))
    assigned = ASSIGN.replace("\\", "\\\\").replace("'", "\\'")
    base = F.expr(f"""array_sort(concat(
        transform(filter(_assign, x -> char_length(regexp_extract(x.hit, '{assigned}', 1)) >= {MIN_ASSIGNED}),
                  x -> named_struct('start', x.start, 'kind', 0, 'end', x.end)),
        transform(_access, x -> named_struct('start', x.start, 'kind', 1, 'end', x.end)),
        transform(_hex, x -> named_struct('start', x.start, 'kind', 2, 'end', x.end))))""")
    tested = F.expr(f"""transform(
        filter(_random, x -> NOT exists(_base, b -> b.start < x.end AND x.start < b.end)),
        x -> named_struct('start', x.start, 'end', x.end, 'evidence', {_evidence('x.hit')}))""")
    return d.withColumn("_base", base).withColumn("_tested", tested).drop(*(f"_{k}" for k in patterns))


def evidence_needed(scanned: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> list[float]:
    """Benjamini-Hochberg thresholds for short, medium and long strings.

    Evidence is counted in steps of 0.1, capped at 100, so at most 1001 counts
    per class leave the aggregation, whatever the number of strings.
    """
    one = scanned.select(F.explode("_tested").alias("x")).select(
        _length_class(F.col("x.end") - F.col("x.start")).alias("size"),
        F.least(F.floor(F.col("x.evidence") * 10), F.lit(1000)).alias("step"),
    )
    counts: dict[int, dict[int, int]] = {0: {}, 1: {}, 2: {}}
    for r in one.groupBy("size", "step").count().collect():
        counts[r["size"]][r["step"]] = r["count"]
    needed = []
    for by_step in counts.values():
        total, above, least = sum(by_step.values()), 0, float("inf")
        for step in sorted(by_step, reverse=True):
            above += by_step[step]
            if step > 0 and 10 ** (-step / 10) <= false_discoveries * above / total:
                least = step / 10
        needed.append(least)
    return needed


def _all_spans(needed: list[float]) -> Column:
    """``_base`` with the strings whose evidence suffices, in order."""
    enough = F.expr(
        "filter(_tested, x -> x.evidence >= CASE WHEN x.end - x.start < 32 THEN {} WHEN x.end - x.start < 64 THEN {} ELSE {} END)".format(
            *(f"CAST('{x}' AS DOUBLE)" for x in needed)
        )
    )
    added = F.transform(enough, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end")))
    return F.array_sort(F.concat("_base", added))


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """[doc_id, n_assign, n_access, n_hex, n_random, base_spans, spans] for every row.

    Spans are written ``kind:start:end`` and joined by commas, by start and
    then kind.  A null text counts as empty and has none.  Repeated rows repeat
    their result, ids may be null, and other columns are ignored.
    """
    found = stage(scan(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text"), "secret-spans")
    found = found.withColumn("_all", _all_spans(evidence_needed(found)))
    count = [F.expr(f"CAST(size(filter(_all, x -> x.kind = {k})) AS BIGINT)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *count, _listed("_base").alias("base_spans"), _listed("_all").alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``[secret]``.

    Overlapping spans are replaced together.  ``length_col``, if there is such
    a column, gets the new length of the texts that changed.
    """
    only_text = docs.select(F.col(text_col).alias("text"))
    needed = evidence_needed(stage(scan(only_text).select("_tested").where(F.size("_tested") > 0), "secret-strings"))
    d = scan(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(text_col).alias("text")))
    d = d.withColumn("_all", _all_spans(needed))
    masked = F.expr(f"""aggregate(_all, named_struct('at', 0, 'out', ''),
        (a, x) -> named_struct('at', greatest(a.at, x.end), 'out', CASE WHEN x.start < a.at THEN a.out
            ELSE concat(a.out, substring(text, a.at + 1, x.start - a.at), '{MASK}') END),
        a -> concat(a.out, substring(text, a.at + 1)))""")
    d = d.withColumn("_new", F.when(F.size("_all") > 0, masked))

    def column(f: T.StructField) -> Column:
        old = F.col("_row").getField(f.name)
        if f.name == text_col:
            return F.coalesce("_new", old).alias(f.name)
        if f.name == length_col:
            return F.coalesce(F.char_length("_new").cast(f.dataType), old).alias(f.name)
        return old.alias(f.name)

    return d.select(*map(column, docs.schema.fields))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n_assign, n_access, n_hex, base_sha256, spans]: secrets of every document."""
    found = find_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random")
