"""Replay archived rows in waves (batches ordered by arrival time) to backfill a new warehouse or simulate its runs."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import FEEDS, LANDED_AT, Feed
from ordermart.operators.sets import union_all
from ordermart.session import new_work_dir
from ordermart.sources.files import Location
from ordermart.sources.landing import to_json_line

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Archives are ordered by arrival time, so few tasks write each wave. Small row groups allow parallel reads.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "20000"}
# JSON compresses about 8x. Gzip is not splittable, so keep the files small.
_LANDING_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "200000"}


def to_feed_lines(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Serialize archived rows to their feeds' JSON format, returning the columns feed, line and ``landed_at``."""
    return union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            to_json_line(*feed.fields).alias("line"),
            LANDED_AT,
        )
        for feed, df in feed_dfs.items()
    )


def land_in_waves(
    lines_df: DataFrame, landing_dir: str, cutoffs: Sequence[datetime] = ()
) -> Iterator[int]:
    """Write each known feed's lines to its landing directory, yielding the 1-based wave number after each wave.

    Each cutoff starts a new wave. All files are compressed and staged in one pass, then renamed into place per wave.
    """
    spark = lines_df.sparkSession
    staging_dir = Location(spark, new_work_dir(spark, "waves"))
    known_feeds_df = lines_df.filter(F.col("feed").isin(*(feed.name for feed in FEEDS)))
    writer = known_feeds_df.select("line", assign_wave(cutoffs), "feed").write.options(
        **_LANDING_WRITE_OPTIONS
    )
    writer.partitionBy("wave", "feed").text(staging_dir.path)
    for wave_number in range(1, len(cutoffs) + 2):
        wave_dir = staging_dir / f"wave={wave_number}"
        for feed_dir in wave_dir.children():
            target_path = f"{landing_dir}/{feed_dir.removeprefix('feed=')}/{staging_dir.name}-{wave_number}"
            (wave_dir / feed_dir).move_to(Location(spark, target_path))
        yield wave_number


def land_all(lines_df: DataFrame, landing_dir: str) -> None:
    """Write all lines to their landing directories in a single wave."""
    next(land_in_waves(lines_df, landing_dir))


def stream_in_waves(df: DataFrame, num_waves: int) -> Iterator[DataFrame]:
    """Yield the same streaming DataFrame once per wave, each time with one more wave of ``df`` available.

    Waves are ordered by ``landed_at`` and are roughly equal in size.
    """
    spark = df.sparkSession
    work_dir = Location(spark, new_work_dir(spark, "waves"))
    staging_dir = work_dir / "staged"
    source_dir = work_dir / "inbox"
    writer = df.select(
        "*", assign_wave(_compute_quantile_cutoffs(df, num_waves))
    ).write.options(**_SPLITTABLE_PARQUET_OPTIONS)
    writer.parquet(staging_dir.path, partitionBy="wave")
    source_dir.make_folder()
    stream_df = spark.readStream.schema(df.schema).parquet(
        source_dir.path, recursiveFileLookup=True
    )
    for wave_number in range(1, num_waves + 1):
        wave_dir = staging_dir / f"wave={wave_number}"
        if wave_dir.exists():
            wave_dir.move_to(source_dir / f"wave-{wave_number}")
        yield stream_df


def _compute_quantile_cutoffs(df: DataFrame, num_waves: int) -> list[datetime]:
    seconds_df = df.select(F.unix_seconds(LANDED_AT).alias("seconds"))
    quantiles = seconds_df.approxQuantile(
        "seconds", [i / num_waves for i in range(1, num_waves)], 0.01
    )
    return [_EPOCH + timedelta(seconds=seconds + 1) for seconds in quantiles]


def assign_wave(cutoffs: Sequence[datetime]) -> Column:
    """Return a column with each row's 1-based wave number."""
    return sum(
        ((F.col(LANDED_AT) >= cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    ).alias("wave")
