"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "id tag document spans kept cut score fingerprint root anchor offset start end label matches clauses found "
    "position repeat piece bucket n_tokens total payload digest header vector row column held_out"
).split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls and appending CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat(f"own {column}", table.num_rows))
    return table


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(3)


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect(config={"threads": 4, "temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.from_arrow(
                pq.read_table(f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
            ).create(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_input_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(f"own {column}" for column in CONFLICTING_COLUMNS)
    ]
