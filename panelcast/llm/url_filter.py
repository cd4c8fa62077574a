"""Point-in-time URL filtering against a blocklist, as of each page's fetch time.

The blocklist is a changelog of timestamped entries with these columns:

- `pattern`: a domain, which also matches its subdomains, with an optional path, which also matches its subpaths;
- `action`: `block`, `allow`, or `delist` to remove the pattern;
- `category`: the reason for the listing;
- `listed_at` and `expires_at`: when the entry takes effect and when it expires (null means never).

All logic is implemented with DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from panelcast.llm.columns import int_range, evaluate_once, unique_column_name
from panelcast.llm.joins import left_join_sparse, flag_possible_matches, salt
from panelcast.sources.folders import materialize

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("delist", "allow", "block")
# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?"
    r"(\[[0-9a-f:.]+\]|[^/?#:@\s]+)(?::\d*)?(/[^?#]*|(?=[?#]|\s*$))"
)


def _host_labels(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), URL_PATTERN, 1), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(
        split(rtrim(regexp_extract(lower(url), URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Generate every pattern matching the URL, up to `max_labels` host labels and `max_segments` path segments."""

    def expand_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        depths = int_range(0, least(size(segments), lit(max_segments)) + 1)

        def build_domain_patterns(n_labels: Column) -> Column:
            domain = F.slice(labels, -n_labels, n_labels)
            return transform(
                depths,
                lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
            )

        return flatten(
            transform(
                int_range(1, least(size(labels), lit(max_labels))),
                build_domain_patterns,
            )
        )

    return evaluate_once(
        struct(
            _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
        ),
        expand_patterns,
    )


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert the changelog into non-overlapping [`valid_from`, `valid_to`) intervals per pattern.

    An entry is valid until it expires or the pattern's next entry takes effect. A null bound is unbounded, so an
    undated entry has no start. Entries without a host or a known action are ignored. Timestamp ties are broken by
    action (`block` over `allow` over `delist`), then by latest expiry.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    action = lower(trim("action"))
    expiry = col("expires_at").cast("timestamp")
    entry = struct(
        array_position(lit(list(ACTIONS)), action).alias("rank"),
        expiry.isNull().alias("lasting"),
        expiry.alias("expires_at"),
        action.alias("action"),
        "category",
    )
    parsed_df = entries_df.select(
        _build_pattern(labels, segments).alias("pattern"),
        size(labels).alias("n_labels"),
        size(segments).alias("n_segments"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        entry.alias("entry"),
    )
    key_cols = ["pattern", "n_labels", "n_segments", "valid_from"]
    changes_df = (
        parsed_df.where("n_labels > 0 and entry.rank > 0")
        .groupBy(*key_cols)
        .agg(F.max("entry").alias("entry"))
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    intervals_df = changes_df.select(
        *key_cols,
        least(next_start, col("entry.expires_at")).alias("valid_to"),
        "entry.action",
        "entry.category"
    )
    return intervals_df.where(
        "action != 'delist' and coalesce(valid_from < valid_to, true)"
    )


def _as_of_join_entries(probes_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each probe's `capture` to the `entry` that was active for its pattern at time `at`.

    Probes and interval starts are unioned and scanned in one window, so the cost scales with the sum of their row
    counts however long a pattern's history is. Salting spreads frequently fetched sites over several window
    partitions to reduce skew, with the intervals replicated to each.
    """
    probes_df = probes_df.withColumn("salt", salt("capture"))
    starts_df = intervals_df.select(
        "pattern", col("valid_from").alias("at"), struct("*").alias("entry")
    )
    starts_df = starts_df.join(
        probes_df.select("pattern", "salt").distinct(), "pattern"
    )
    is_probe = col("capture").isNotNull()
    window = Window.partitionBy("pattern", "salt").orderBy(
        is_probe & col("at").isNull(), "at", is_probe
    )
    latest_entry = last("entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_df = probes_df.unionByName(starts_df, allowMissingColumns=True).withColumn(
        "entry", latest_entry
    )
    is_active = col("entry.valid_to").isNull() | (col("at") < col("entry.valid_to"))
    return merged_df.where(is_probe & col("entry").isNotNull() & is_active).select(
        "capture", "entry"
    )


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Classify each row's `url` against the entries that were active at its `fetched_at`.

    Returns all rows and columns of `captures_df`, and adds `verdict` (`block`, `allow`, `unlisted` or `invalid`),
    `kept`, and the matched entry's `pattern`, `category`, `valid_from` and `valid_to`. The most specific match
    takes precedence: longest domain, then longest path. Case, scheme, user, port, query and fragment
    are ignored.

    A URL that is null or has no host is `invalid` and not kept. A capture without a timestamp matches only
    open-ended entries. Duplicate rows get the same result, and an empty list leaves all valid URLs unlisted.
    """
    intervals_df = materialize(build_validity_intervals(entries_df), "validity")
    max_sizes = intervals_df.agg(
        zeroifnull(F.max("n_labels")), zeroifnull(F.max("n_segments"))
    ).first()

    url = coalesce("url", lit(""))
    capture_key = struct(
        url.alias("url"), col("fetched_at").cast("timestamp").alias("at")
    )
    probes_df = captures_df.select(capture_key.alias("capture")).select(
        "capture",
        "capture.at",
        explode(_covering_patterns(col("capture.url"), *max_sizes)).alias("pattern"),
    )
    probes_df = flag_possible_matches(
        probes_df, col("pattern"), intervals_df.select("pattern"), "listed"
    )
    matches_df = _as_of_join_entries(
        probes_df.where("listed").drop("listed").distinct(), intervals_df
    )
    most_specific_entry = max_by("entry", struct("entry.n_labels", "entry.n_segments"))
    best_matches_df = matches_df.groupBy(col("capture").alias("key")).agg(
        most_specific_entry.alias("finding")
    )

    match_col = unique_column_name(captures_df, "finding")
    entry = col(match_col)
    verdict = when(size(_host_labels(url)) == 0, "invalid").otherwise(
        coalesce(entry["action"], lit("unlisted"))
    )
    output_cols = {"verdict": verdict, "kept": verdict.isin("allow", "unlisted")}
    output_cols |= {
        name: entry[name] for name in ("pattern", "category", "valid_from", "valid_to")
    }
    return (
        left_join_sparse(captures_df, capture_key, best_matches_df, match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )
