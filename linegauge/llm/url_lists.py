"""Match crawl captures against the URL lists that were in effect at fetch time.

Domains change ownership and lists get corrected, so the current list does not apply to older
captures. The list change log is converted to validity intervals, and each capture is matched to
them by host and path with a point-in-time join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    bool_and,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    lower,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
)

from linegauge.llm.corpus import store
from linegauge.runtime import MOST_BROADCAST_BYTES

# Matches scheme, user, host, port and path. All but the host are optional, so it also parses list entries.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
_NUM_SALTS = 16
_INTERVAL_BYTES = 64


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build validity intervals from `list_name`, `entry`, `action` (`add` or `remove`) and `effective_at`.

    An entry is a domain with an optional path, and also matches subdomains and subpaths.
    Returns `list_name`, the normalized `entry`, `valid_from` and the exclusive `valid_to`, which
    is null while the entry is active. Adding a listed entry or removing an unlisted one is a
    no-op. If an add and a remove share a timestamp, the remove takes precedence. Changes with a
    null field, no host or an unknown action are ignored.
    """
    entry = array_join(
        array_prepend(_path_segments("entry"), array_join(_host_labels("entry"), ".")),
        "/",
    )
    states = (
        changes.filter(
            col("action").isin("add", "remove") & (size(_host_labels("entry")) > 0)
        )
        .select(
            "list_name",
            entry.alias("entry"),
            expr("CAST(effective_at AS TIMESTAMP) AS valid_from"),
            "action",
        )
        .dropna()
        .groupBy("list_name", "entry", "valid_from")
        .agg(bool_and(col("action") == "add").alias("listed"))
    )
    window = Window.partitionBy("list_name", "entry").orderBy("valid_from")
    transitions = states.withColumn(
        "was_listed", lag("listed", default=False).over(window)
    ).filter("listed != was_listed")
    return (
        transitions.withColumn("valid_to", lead("valid_from").over(window))
        .filter("listed")
        .drop("listed", "was_listed")
    )


def _expand_candidate_entries(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into the entries that could match it, up to the lists' maximum host and path depth."""
    url_parts = fetches.select(
        "*",
        _host_labels("url").alias("labels"),
        _path_segments("url").alias("segments"),
    )
    return (
        url_parts.filter("size(labels) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
        )
        .selectExpr(
            "*", "array_join(slice(labels, -n_labels, n_labels), '.') AS domain"
        )
        .selectExpr(
            "*", "concat_ws('/', domain, slice(segments, 1, n_segments)) AS entry"
        )
        .drop("labels", "segments", "domain")
    )


def flag_blocked_captures(
    captures: DataFrame, intervals: DataFrame, allow_lists: Sequence[str] = ()
) -> DataFrame:
    """Add `blocked` and the best match's `list_name`, `entry`, `valid_from` and `valid_to` to each capture.

    Entries that match `url` at `fetched_at` are ranked by longest host, then longest path. The
    best match blocks the capture unless its list is in `allow_lists`. Ties go to a blocking
    entry, then to the list name that sorts last.

    Unmatched captures are not blocked and get null match columns. This includes captures with a
    null timestamp or a URL that is null, empty or has no host. URL length is unlimited. All rows
    are preserved, including duplicates. Existing columns with the output names are overwritten,
    and empty input returns empty output.
    """
    stored_intervals = store(
        intervals.select("list_name", "entry", "valid_from", "valid_to"),
        size=f"coalesce(sum(octet_length(list_name) + octet_length(entry) + {_INTERVAL_BYTES}), 0)",
        labels="coalesce(max(size(split(substring_index(entry, '/', 1), '[.]'))), 1)",
        segments="coalesce(max(size(split(entry, '/')) - 1), 0)",
    )
    fetches = captures.select("url", col("fetched_at").cast("timestamp"))
    candidates = _expand_candidate_entries(
        fetches,
        stored_intervals.metrics["labels"],
        stored_intervals.metrics["segments"],
    )
    if stored_intervals.metrics["size"] <= MOST_BROADCAST_BYTES:
        matches = candidates.join(broadcast(stored_intervals.frame), "entry")
    else:
        # Crawls are skewed towards a few domains, so salt the join key to spread each entry across tasks.
        salted_candidates = candidates.withColumn(
            "salt", pmod(F.hash("url", "fetched_at"), lit(_NUM_SALTS))
        )
        salted_intervals = stored_intervals.frame.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
        matches = salted_candidates.join(salted_intervals, ["entry", "salt"])
    active_matches = matches.filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    output_cols = ["blocked", "list_name", "entry", "valid_from", "valid_to"]
    best_matches = (
        active_matches.withColumn("blocked", ~col("list_name").isin(list(allow_lists)))
        .groupBy(struct("url", "fetched_at").alias("fetch"))
        .agg(F.max(struct("n_labels", "n_segments", *output_cols)).alias("verdict"))
    )
    # Materialize the matches so this side of the join is a plain scan and Spark can split skewed partitions.
    best_matches = store(best_matches).frame
    captures = captures.drop(*output_cols)
    fetch_key = best_matches["fetch"]
    join_condition = (captures["url"] == fetch_key["url"]) & (
        captures["fetched_at"].cast("timestamp") == fetch_key["fetched_at"]
    )
    match_cols = [best_matches["verdict"][name].alias(name) for name in output_cols]
    joined = captures.join(best_matches, join_condition, "left").select(
        captures["*"], *match_cols
    )
    return joined.withColumn("blocked", coalesce("blocked", lit(False)))
