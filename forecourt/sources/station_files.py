"""Read station feed files, each containing a single gzipped JSON document.

Spark cannot decompress a binary column, so decompression runs in Python. Spark parses the JSON.
"""

import gzip
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    when,
)

from forecourt.feeds import STATIONS_FEED
from forecourt.schemas import FILE_KEY, to_ddl
from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The JSON field holding the station list, and the mapping from output columns to feed fields.
STATION_LIST_FIELD = "ListaEESSPrecio"
FEED_FIELDS = {
    "station_id": "IDEESS",
    "brand": "Rótulo",
    "province": "Provincia",
    "municipality": "Municipio",
    "address": "Dirección",
    "lat": "Latitud",
    "lon": "Longitud (WGS84)",
    "price_g95": "Precio Gasolina 95 E5",
    "price_g98": "Precio Gasolina 98 E5",
    "price_diesel": "Precio Gasoleo A",
}

STATION_SCHEMA = f"struct<{to_ddl(dict.fromkeys(FEED_FIELDS.values(), 'string'))}>"
DOCUMENT_SCHEMA = (
    f"struct<{STATION_LIST_FIELD}: array<{STATION_SCHEMA}>, end_mark: string>"
)
ENVELOPE_SCHEMA = f"parts array<{DOCUMENT_SCHEMA}>, malformed string"
STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

TEXT_BATCH_SCHEMA = pa.schema(
    {
        "raw_day": pa.date32(),
        "file_name": pa.string(),
        "text": pa.string(),
        "problem": pa.string(),
    }
)
MAX_BATCH_CHARACTERS = 16 * 1024**2


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress files and rebatch by decompressed size, which is many times the input size."""
    buffered_rows, buffered_chars = [], 0
    for batch in batches:
        for day, name, content in zip(*batch.columns):
            row = {"raw_day": day.as_py(), "file_name": name.as_py()}
            try:
                row["text"] = gzip.decompress(content.as_py()).decode("utf-8-sig")
                buffered_chars += len(row["text"])
            except (OSError, EOFError, zlib.error, UnicodeDecodeError) as error:
                row["problem"] = f"not gzipped UTF-8: {error}"
            buffered_rows.append(row)
            if buffered_chars >= MAX_BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffered_rows, TEXT_BATCH_SCHEMA)
                buffered_rows, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, TEXT_BATCH_SCHEMA)


def scan_station_files(files_df: DataFrame) -> DataFrame:
    """Parse landed station files into one row per station, with fields as raw strings.

    A file with no stations still produces one row, with a null ``pos``. Its ``problem`` column
    explains why the file is unreadable, or is null if the station list is simply empty.
    """
    text_df = (
        files_df.filter(col("source") == STATIONS_FEED.name)
        .select(*FILE_KEY, "content")
        .mapInArrow(_unzip, f"{to_ddl(FILE_KEY)}, text string, problem string")
    )
    # Spark ignores anything after the first JSON value, so wrap the text in an array followed by a
    # random sentinel. The sentinel is the second element only if the text is one complete document.
    sentinel = uuid4().hex
    envelope = concat(
        lit('{"parts":['), "text", lit(f',{{"end_mark":"{sentinel}"}}]}}')
    )
    document, trailer = (get("envelope.parts", index) for index in (0, 1))
    stations = document[STATION_LIST_FIELD]
    is_valid_json = (
        trailer["end_mark"].eqNullSafe(sentinel) & col("envelope.malformed").isNull()
    )
    parse_error = coalesce(
        "problem",
        when(~is_valid_json, "not a whole JSON document"),
        when(stations.isNull(), "no list of stations"),
    )
    readable_stations = when(col("problem").isNull(), stations)
    station_cols = (
        col("station")[field].alias(name) for name, field in FEED_FIELDS.items()
    )
    return (
        text_df.withColumn(
            "envelope", from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn("problem", parse_error)
        .select(
            *FILE_KEY,
            "problem",
            posexplode_outer(readable_stations).alias("pos", "station"),
        )
        .select(*FILE_KEY, "pos", *station_cols, "problem")
    )


def extract_station_records(scan_df: DataFrame) -> DataFrame:
    """Return a scan's station records, dropping placeholder rows for empty or unreadable files."""
    return scan_df.filter(col("pos").isNotNull()).drop("problem")
