"""Parse the open-data catalogue that lists the monthly police archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    desc,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
)

from roadtally.functions.columns import named
from roadtally.operators.ranking import first_per_key, build_timeline

# The catalogue's type code for cross-section traffic volumes; also the prefix of each archive's file name.
ARCHIVE_TYPE = "typeB"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that are exactly one complete JSON array, with each element's raw JSON in ``entries``."""
    # The parser stops after the first value, so add a sentinel field after the array to detect trailing content.
    wrapped = concat(lit('{"entries":'), "catalog_json", lit(',"complete":true}'))
    parsed = from_json(
        wrapped, "entries array<string>, complete boolean", _STRICT_JSON_OPTIONS
    )
    return snapshots.select("fetched_at", inline(array(parsed))).filter(
        "complete AND entries IS NOT NULL"
    )


def extract_archive_links(snapshots: DataFrame) -> DataFrame:
    """Extract each archive's ``link``, ``file_name`` and position (``place``) from ``parse_valid_snapshots`` output.

    Each nesting level is parsed separately, so one malformed entry does not cause the others to be dropped.
    """
    entry = from_json("entry", "type string, targetList array<string>")
    return (
        snapshots.select("fetched_at", posexplode("entries").alias("entry_no", "entry"))
        .filter(entry["type"] == ARCHIVE_TYPE)
        .select(
            "fetched_at",
            "entry_no",
            posexplode(entry["targetList"]).alias("target_no", "target"),
        )
        .withColumn("link", from_json("target", "link string")["link"])
        .filter("link != ''")
        .select(
            "fetched_at",
            "link",
            *named(
                file_name="substring_index(link, '/', -1)",
                place="struct(entry_no, target_no)",
            ),
        )
    )


def plan_downloads(
    snapshots: DataFrame,
    regions: DataFrame,
    downloaded: DataFrame,
    months: Sequence[str],
    base_url: str,
) -> DataFrame:
    """Return the archive ``url`` and ``status`` for each region and month, using the latest valid catalogue.

    ``downloaded`` lists the ``region_key`` and ``year_month`` of the archives that are already stored.
    """
    links = extract_archive_links(
        parse_valid_snapshots(snapshots).orderBy(desc("fetched_at")).limit(1)
    )
    link_suffix = f"concat('/{ARCHIVE_TYPE}_', roman, '_', left(year_month, 4), '_', right(year_month, 2), '.zip')"
    requested = regions.select(
        "region_key", "roman", explode(lit(list(months))).alias("year_month")
    )
    matches = requested.withColumn("ending", expr(link_suffix)).join(
        links,
        expr("file_name = substring_index(ending, '/', -1) AND endswith(link, ending)"),
        "left",
    )
    join_keys = ["region_key", "year_month"]
    status = "CASE WHEN is_held THEN 'held' WHEN link IS NOT NULL THEN 'fetch' ELSE 'not_listed' END"
    return (
        first_per_key(matches, join_keys, ["place"])
        .join(
            downloaded.select(*join_keys, lit(True).alias("is_held")).distinct(),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            concat(lit(base_url), "link").alias("url"),
            *named(status=status),
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the archives added, removed or reissued between consecutive valid snapshots."""
    valid_snapshots = parse_valid_snapshots(snapshots)
    join_keys = ["fetched_at", "file_name"]
    links = first_per_key(extract_archive_links(valid_snapshots), join_keys, ["place"])
    previous_links = (
        links.join(build_timeline(valid_snapshots, "fetched_at"), "fetched_at")
        .filter("next IS NOT NULL")
        .select(*named(fetched_at="next", old_link="link"), "file_name")
    )
    change_type = "CASE WHEN old_link IS NULL THEN 'added' WHEN new_link IS NULL THEN 'removed' ELSE 'reissued' END"
    return (
        previous_links.join(
            links.select(*join_keys, *named(new_link="link")), join_keys, "full"
        )
        .filter("NOT old_link <=> new_link")
        .select(*join_keys, *named(change=change_type), "old_link", "new_link")
    )
