"""Evaluate web captures against a URL blocklist as of their fetch time. All processing stays in the JVM."""

from pyspark.sql import DataFrame

from zonewright.functions.expressions import with_sql_columns, literal, summarize
from zonewright.llm.corpus import with_computed_columns
from zonewright.operators.skew import Lookup, checkpoint_for_joins

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
CAPTURE_COLUMNS = {"url": "STRING", "fetched_at": "TIMESTAMP"}

# An optional scheme and user, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
# Sentinel end time for open-ended intervals, in epoch microseconds. Later than any valid timestamp.
_OPEN_END_MICROS = 2**59
_MICROS_PER_DAY = 86_400_000_000
# Time buckets at each level are 2**_LEVEL_BITS times as wide as those at the level below.
_LEVEL_BITS = 4


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert blocklist history to rows of `pattern`, `action`, `valid_from` and `valid_to` (null if open-ended).

    Each entry has a `pattern`, an `action`, a `listed_at` timestamp and an optional `expires_at`. A pattern is a
    host with an optional path. A 'block' or 'allow' entry is valid from `listed_at` until it expires or is
    superseded by the pattern's next entry, which may simply 'remove' it. Ties on `listed_at` are broken by action
    ('block' over 'allow' over 'remove'), then by latest expiry. Entries without a host, a `listed_at` or a known
    action are ignored.
    """
    return _build_intervals(entries).selectExpr(
        "pattern",
        "action",
        "timestamp_micros(start) AS valid_from",
        f"timestamp_micros(nullif(end, {_OPEN_END_MICROS})) AS valid_to",
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's `url` against the entries that were valid as of its `fetched_at` time.

    A pattern matches its host and all subdomains, and its path and all subpaths, ignoring case, scheme, port and
    query. Among valid entries, the longest host takes precedence, then the longest path. Intervals are
    start-inclusive and end-exclusive. Returns all rows and columns of `captures`, plus a `blocked` flag and the
    `matched_pattern`, `matched_action` and `matched_since` of the best match (null if there is none).

    A capture with a null URL, a null fetch time or a URL without a host matches nothing and is not blocked.
    Duplicate captures get the same result. An empty blocklist blocks nothing.
    """
    intervals = _bucket_intervals_by_time(
        checkpoint_for_joins(_build_intervals(entries))
    )
    pattern_lookup = Lookup(
        summarize(
            intervals, ["pattern"], levels="collect_set(level)", depth="max(depth)"
        ),
        ["pattern"],
        labels="coalesce(max(depth.labels), 1)",
        segments="coalesce(max(depth.segments), 0)",
    )
    interval_lookup = Lookup(intervals.drop("depth"), ["pattern", "level", "cell"])

    def with_matched_entry(df: DataFrame) -> DataFrame:
        df = with_sql_columns(
            df, url_digest="unhex(sha2(url, 256))", time="unix_micros(fetched_at)"
        )
        join_keys = ["url_digest", "time"]
        candidates = pattern_lookup.join(
            _explode_covering_patterns(
                df.select("url", *join_keys), pattern_lookup.figures
            )
        )
        candidates = with_sql_columns(
            with_sql_columns(candidates, level="explode(levels)"),
            cell=f"shiftright(time, level * {_LEVEL_BITS})",
        )
        valid_matches = interval_lookup.join(candidates).filter(
            "start <= time AND time < end"
        )
        best_matches = summarize(
            valid_matches, join_keys, entry="max(struct(depth, pattern, action, start))"
        )
        return Lookup(best_matches, join_keys).join(df, "left")

    return with_computed_columns(
        captures,
        with_matched_entry,
        CAPTURE_COLUMNS,
        blocked="entry.action <=> 'block'",
        matched_pattern="entry.pattern",
        matched_action="entry.action",
        matched_since="timestamp_micros(entry.start)",
    )


def _with_url_parts(df: DataFrame, url_column: str) -> DataFrame:
    """Parse a URL column into host `labels` and path `segments`, and drop rows without a host."""
    host_sql, path_sql = (
        f"regexp_extract(lower({url_column}), {literal(_URL_PATTERN)}, {group})"
        for group in (1, 2)
    )
    labels_sql = rf"filter(split({host_sql}, '\\.'), label -> label NOT IN ('', '*'))"
    return with_sql_columns(
        df, labels=labels_sql, segments=f"array_remove(split({path_sql}, '/'), '')"
    ).filter("size(labels) > 0")


def _build_pattern(labels_sql: str, segments_sql: str) -> str:
    return f"concat_ws('/', array_join({labels_sql}, '.'), {segments_sql})"


def _build_intervals(entries: DataFrame) -> DataFrame:
    expiry_sql = (
        "unix_micros(CAST(expires_at AS TIMESTAMP))"
        if "expires_at" in entries.columns
        else "NULL"
    )
    normalized = entries.selectExpr(
        "pattern",
        "unix_micros(CAST(listed_at AS TIMESTAMP)) AS start",
        f"array_position(array{ACTIONS}, lower(action)) AS strength",
        "lower(action) AS action",
        f"coalesce({expiry_sql}, {_OPEN_END_MICROS}) AS expiry",
    )
    normalized = with_sql_columns(
        _with_url_parts(
            normalized.filter("start IS NOT NULL AND strength > 0"), "pattern"
        ),
        pattern=_build_pattern("labels", "segments"),
        depth="struct(size(labels) AS labels, size(segments) AS segments)",
    )
    changes = summarize(
        normalized,
        ["pattern", "start"],
        entry="max(struct(strength, expiry, action, depth))",
    )
    changes = changes.selectExpr(
        "pattern", "start", "entry.*", f"start DIV {_MICROS_PER_DAY} AS day"
    )
    # Find the next entry within each day and then across days, so a pattern's long history never lands in one task.
    day_boundaries = summarize(changes, ["pattern", "day"], first="min(start)")
    day_boundaries = day_boundaries.selectExpr(
        "pattern",
        "day",
        "lead(first) OVER (PARTITION BY pattern ORDER BY day) AS start",
    ).dropna()
    changes = changes.unionByName(day_boundaries, allowMissingColumns=True)
    changes = with_sql_columns(
        changes,
        end="least(expiry, lead(start) OVER (PARTITION BY pattern, day ORDER BY start))",
    )
    return changes.filter("action != 'remove' AND start < end").select(
        "pattern", "depth", "action", "start", "end"
    )


def _bucket_intervals_by_time(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps, at the lowest level with buckets wide enough.

    A pattern's intervals do not overlap, so each bucket (`cell`) holds only a few, regardless of history length.
    This turns the as-of join into an equi-join, where a capture probes one bucket per level used by the pattern.
    """
    intervals = with_sql_columns(
        intervals, level=f"int(ceil(length(bin(end - start)) / {_LEVEL_BITS}))"
    )
    first_bucket, last_bucket = (
        f"shiftright({time_sql}, level * {_LEVEL_BITS})"
        for time_sql in ("start", "end - 1")
    )
    return with_sql_columns(
        intervals, cell=f"explode(sequence({first_bucket}, {last_bucket}))"
    )


def _explode_covering_patterns(
    captures: DataFrame, max_depth: dict[str, int]
) -> DataFrame:
    """Explode each capture into one row per `pattern` that would match it, up to the blocklist's maximum depth."""
    df = _with_url_parts(captures, "url")
    df = with_sql_columns(
        df, n_labels=f"explode(sequence(1, least(size(labels), {max_depth['labels']})))"
    )
    df = with_sql_columns(
        df,
        n_segments=f"explode(sequence(0, least(size(segments), {max_depth['segments']})))",
    )
    pattern_sql = _build_pattern(
        "slice(labels, -n_labels, n_labels)", "slice(segments, 1, n_segments)"
    )
    return df.selectExpr("url_digest", "time", f"{pattern_sql} AS pattern")
