"""URL allowlist and blocklist filtering using a sort-merge range join.

Each rule is keyed by its reversed host labels, such as ``com.example.`` or, with a path,
``com.example.#/en/``, and covers the interval of all keys with that prefix. These intervals nest.
Rules and URLs are sorted together and scanned one key range at a time. Each rule carries a stack of
its enclosing rules, which is forward-filled to the URLs and filtered to the rules that still match.
Neither side is broadcast or grouped by host, so large rule lists and heavily skewed hosts both scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    when,
)

from skillatlas.functions.literals import array_literal
from skillatlas.llm.columns import ascii_lower, pack_row, text_or_empty, unpack_row
from skillatlas.llm.ranges import KeyRanges, compute_key_ranges
from skillatlas.plans.joins import attach, get_shuffle_partitions
from skillatlas.plans.lineage import Measured, materialize, measure

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Hosts and paths never contain this character, so it is a safe delimiter within a key.
_KEY_TERMINATOR = "#"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 2)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (host, path, verdict). Read long lists from files instead."""
    records = [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    rules_array = array_literal(
        records, "struct<host: string, path: string, verdict: string>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every input row.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of
    the URL's path; a null path is treated as empty. Precedence goes to the longest combined host and
    path, then the longest host, then "block". If no rule matches, the rule is null and the verdict
    is ``default``. A URL that is null or has no ``://`` has an empty host and path. Rules with no
    host, a ``#`` or an unknown verdict are ignored. The four output columns overwrite input columns
    with the same names.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    packed_df = pack_row(pages, host=url_host(url_column), path=url_path(url_column))
    keyed_rules = _build_keyed_rules(rules)
    host_paths = measure(packed_df.select("host", "path").distinct())
    depths = sorted(
        {*keyed_rules.totals["path_depths"], keyed_rules.totals["host_depth"] or 1}
    )
    probes_df = _build_lookup_keys(host_paths.frame, depths)
    ranges = compute_key_ranges(
        probes_df.select("key").union(keyed_rules.frame.select("key")),
        host_paths.rows * len(depths) + keyed_rules.rows,
        get_shuffle_partitions(pages),
    )
    matches_df = _find_best_matching_rules(
        _build_rule_stacks(keyed_rules), probes_df, ranges
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    verdicts_df = attach(
        packed_df, best_matches_df, ["host", "path"], "left"
    ).withColumns(
        {"rule": col("fit.rule"), "verdict": coalesce("fit.verdict", lit(default))}
    )
    return unpack_row(verdicts_df, "host", "path", "rule", "verdict")


def _reversed_host_labels(host: Column | str) -> Column:
    return reverse(split(host, r"\."))


def _host_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("."))


def _build_keyed_rules(rules: DataFrame) -> Measured:
    """Deduplicate valid rules by key, storing each as a ``fit`` struct that sorts by ascending precedence."""
    host = ascii_lower("host")
    path = text_or_empty("path")
    valid_df = rules.where(
        (host != "")
        & ~concat(host, path).contains(_KEY_TERMINATOR)
        & col("verdict").isin(*VERDICTS)
    )
    key = concat(
        _host_key(_reversed_host_labels(host)),
        when(path == "", "").otherwise(concat(lit(_KEY_TERMINATOR), path)),
    )
    rule_struct = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("rule"),
        key.alias("key"),
    )
    depth = size(_reversed_host_labels(host)).alias("depth")
    has_path = (path != "").alias("has_path")
    return measure(
        valid_df.groupBy(key.alias("key"), depth, has_path).agg(
            F.max(rule_struct).alias("fit")
        ),
        path_depths=collect_set(when(col("has_path"), col("depth"))),
        host_depth=F.max(when(~col("has_path"), col("depth"))),
        key_lengths=collect_set(length("key")),
    )


def _build_lookup_keys(host_paths_df: DataFrame, depths: list[int]) -> DataFrame:
    """Build lookup keys for each host and path, one per parent domain at the given rule depths.

    The full host is appended to the key to avoid skew when many hosts share the same path.
    """
    labels = _reversed_host_labels("host")
    domains = array_distinct(
        array(*[_host_key(F.slice(labels, 1, depth)) for depth in depths])
    )
    return host_paths_df.select(
        "host", "path", explode(domains).alias("domain")
    ).select(
        concat_ws(_KEY_TERMINATOR, "domain", "path", "host").alias("key"),
        "host",
        "path",
    )


def _build_rule_stacks(rules: Measured) -> DataFrame:
    """Collect each rule and its enclosing rules into a ``stack``, with at most one per key length."""
    key_lengths = array_literal(sorted(rules.totals["key_lengths"]), "int")
    prefixes_df = rules.frame.select(
        "key",
        explode(F.filter(key_lengths, lambda n: n <= length("key"))).alias("length"),
    ).select("key", left("key", "length").alias("outer"))
    enclosing_df = attach(
        prefixes_df, rules.select(col("key").alias("outer"), "fit"), "outer"
    )
    return materialize(
        enclosing_df.groupBy("key").agg(collect_list("fit").alias("stack"))
    )


def _find_best_matching_rules(
    stacks_df: DataFrame, probes_df: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Return the highest-precedence matching rule (``fit``) per probe, dropping unmatched probes."""
    stacks_df, probes_df = (
        df.withColumn("range", ranges.number(col("key")))
        for df in (stacks_df, probes_df)
    )
    # Seed each range with the last stack from earlier ranges. This needs only one row per range.
    last_stacks_df = stacks_df.groupBy("range").agg(
        F.max("key").alias("key"), max_by("stack", "key").alias("stack")
    )
    end_range = lead("range", 1, ranges.count - 1).over(Window.orderBy("range"))
    seed_stacks_df = (
        last_stacks_df.withColumn("until", end_range)
        .where("range < until")
        .select(
            "key", "stack", explode(sequence(col("range") + 1, "until")).alias("range")
        )
    )
    events_df = stacks_df.unionByName(seed_stacks_df).unionByName(
        probes_df, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("range")
        .orderBy("key", "host")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = ranges.deal(events_df, "range").withColumn(
        "stack", last("stack", True).over(fill_window)
    )
    matching_rules = F.filter("stack", lambda rule: col("key").startswith(rule["key"]))
    return filled_df.select(
        "host", "path", array_max(matching_rules).alias("fit")
    ).dropna()
