"""Videos arriving over time: keyword videos appended to the keyword table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.videos import VIDEO_SCHEMA, keyword_videos
from tablecraft.streaming.common import append_files, file_stream


def keyword_video_stream(spark: SparkSession, landing: str, creators: DataFrame, table: str, checkpoint: str,
                         word: str = "food", fmt: str = "parquet") -> StreamingQuery:
    """Append arriving videos whose caption mentions ``word``, joined to the creators table.

    The creators are a static table joined to every micro-batch (a stream-static join).
    """
    videos = file_stream(spark, landing, VIDEO_SCHEMA, fmt)
    return append_files(keyword_videos(videos, creators, word), table, checkpoint)
