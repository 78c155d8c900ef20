"""Streaming ingestion of ``::``-delimited rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.ratings import RATING_COLUMNS, is_valid_rating
from halfstar.operators.cleaning import with_rating_year
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.sources.text_files import LINE_SCHEMA, with_rating_fields

SINK_SCHEMA = f"{RATING_SCHEMA}, rating_year INT, line STRING, outcome STRING"


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(input_dir)


class RatingIngest:
    """Appends valid ratings to a typed table and quarantines invalid lines unchanged.

    Both outputs are partitions of a single file sink, so each line is parsed once and each batch
    is committed to both atomically and exactly once, even across restarts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, with a trigger like ``processingTime="1 minute"``."""
        parsed = with_rating_year(with_rating_fields(lines)).withColumns(
            {
                "line": when(~is_valid_rating(), col("line")),
                "outcome": when(is_valid_rating(), "accepted").otherwise("quarantined"),
            }
        )
        writer = (
            parsed.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            f"{self._folder}/table"
        )

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the accepted ratings."""
        self.start(lines, availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the accepted ratings, including ``rating_year``."""
        return self._stored("accepted").select(*RATING_COLUMNS, "rating_year")

    def quarantine(self) -> DataFrame:
        """Return the raw lines that failed validation."""
        return self._stored("quarantined").select("line")

    def _stored(self, outcome: str) -> DataFrame:
        df = self._spark.read.schema(SINK_SCHEMA).parquet(f"{self._folder}/table")
        return df.filter(col("outcome") == outcome)
