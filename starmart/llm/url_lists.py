"""Filter captured pages with a point-in-time join against URL lists as of the capture date.

A list is a change log of dated entries. Each entry blocks, allows or removes a rule, effective from its date.
A rule is either a domain, which also matches its subdomains, or a host with a path, which also matches its
subpaths. Applying the current list to historical captures would drop pages captured before a site became
harmful, and keep harmful pages from a site that has since been cleaned up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starmart.llm.columns import flatten_struct
from starmart.operators.hot_keys import salted_join, make_unique_column_name
from starmart.scratch import stage

# In order of precedence, for when a list has multiple entries for the same rule and date.
ACTIONS = ("block", "allow", "remove")
# Optional scheme and user, the host (group 1), optional port, the path (group 2).
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]]*+\]|[^/?#:\s]*+)(?::[^/?#]*+)?+([^?#\s]*+)"
_NUMERIC_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL or rule to lowercase `host/path`, or null if it has no host.

    Scheme, user, port, query and fragment are dropped, as are a leading `www.`, dots around the host and
    empty path segments.
    """
    host, path = (regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2))
    host = regexp_replace(btrim(host, lit(".")), r"^www\.(?=[^.]+\.)", "")
    return concat(nullif(host, lit("")), regexp_replace(path, r"/(?=/|$)", ""))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries (`list_name`, `rule`, `action`, `entry_date`) to validity intervals.

    Returns `list_name`, `rule`, `action` (`block` or `allow`), `valid_from` and an exclusive `valid_to`, which is
    null for open-ended intervals. No-op entries, such as duplicates, do not start a new interval. Entries with no
    host, an unparseable date or an action not in `ACTIONS` are ignored; a null `list_name` is treated as its own list.
    Entries are deduplicated to one per day before windowing, so window size is bounded by the number of days.
    """
    valid_df = entries.select(
        "list_name",
        normalize_url("rule").alias("rule"),
        col("entry_date").try_cast("date").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action"))
        .cast("int")
        .alias("precedence"),
    ).where("rule IS NOT NULL AND valid_from IS NOT NULL AND precedence > 0")
    action = element_at(lit(list(ACTIONS)), F.min("precedence"))
    daily_df = valid_df.groupBy("list_name", "rule", "valid_from").agg(
        action.alias("action")
    )
    rule_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    changes_df = daily_df.withColumn("before", lag("action").over(rule_window)).where(
        "NOT action <=> before"
    )
    intervals_df = changes_df.withColumn(
        "valid_to", lead("valid_from").over(rule_window)
    )
    return intervals_df.where("action <> 'remove'").select(
        "list_name", "rule", "action", "valid_from", "valid_to"
    )


def match_captures_to_rules(
    captures: DataFrame, intervals: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Join each capture (`url`, `fetched_at`) to the rule in effect on its fetch date, in the session time zone.

    Adds the rule's interval columns, `active_rules` (the number of rules matching the URL on that date) and
    `blocked`. The most specific rule takes precedence; ties prefer a block, then the first list by name. Captures
    with no host or an unparseable timestamp are unmatched and not blocked, as are all captures if `intervals` is
    empty. Very long URLs are matched up to the maximum rule depth. Duplicate rows get identical results, empty input
    produces empty output, and output columns overwrite input columns of the same name. `id_column` may contain
    nulls and is only used to salt hot URLs.
    """
    intervals = stage(intervals)
    url_col, date_col, match_col = (
        make_unique_column_name(name, captures)
        for name in ("_address", "_day", "_outcome")
    )
    keyed_df = captures.withColumns(
        {url_col: normalize_url("url"), date_col: col("fetched_at").try_cast("date")}
    )
    url_dates_df = stage(keyed_df.select(url_col, date_col).dropna().distinct())

    depth_exprs = (
        F.max(regexp_count("rule", lit(delimiter))) for delimiter in (r"\.", "/")
    )
    max_dots, max_slashes = (
        depth or 0 for depth in intervals.agg(*depth_exprs).first()
    )
    candidates_df = url_dates_df.withColumn(
        "rule", explode(_generate_candidate_rules(col(url_col), max_dots, max_slashes))
    )
    is_active = (col("valid_from") <= col(date_col)) & coalesce(
        col(date_col) < col("valid_to"), lit(True)
    )
    active_df = salted_join(
        candidates_df, intervals, ["rule"], struct(url_col, date_col)
    ).where(is_active)

    fields = ["list_name", "rule", "action", "valid_from", "valid_to"]
    best_rule = F.min(struct(-length("rule"), col("action") != "block", *fields))
    match_struct = struct(
        *(best_rule[name].alias(name) for name in fields),
        F.count("*").alias("active_rules"),
    )
    matches_df = stage(
        active_df.groupBy(url_col, date_col).agg(match_struct.alias(match_col))
    )
    joined_df = flatten_struct(
        salted_join(keyed_df, matches_df, [url_col, date_col], id_column, "left").drop(
            url_col, date_col
        ),
        match_col,
    )
    return joined_df.withColumns(
        {
            "active_rules": coalesce("active_rules", lit(0)),
            "blocked": col("action").eqNullSafe("block"),
        }
    )


def _generate_candidate_rules(url: Column, max_dots: int, max_slashes: int) -> Column:
    """Return every rule that could match a normalized URL, up to the maximum depth of the listed rules."""
    segments = split(url, "/", max_slashes + 2)
    host = substring_index(url, "/", 1)
    n_labels = least(regexp_count(host, lit(r"\.")), lit(max_dots)) + 1
    substring_fn = lambda text, delimiter: lambda count: call_function(
        "substring_index", text, lit(delimiter), count
    )
    domains = transform(sequence(-n_labels, lit(-1)), substring_fn(host, "."))
    paths = transform(
        sequence(lit(1), least(size(segments), lit(max_slashes + 1))),
        substring_fn(url, "/"),
    )
    return when(host.rlike(_NUMERIC_HOST_PATTERN), paths).otherwise(
        array_union(domains, paths)
    )
