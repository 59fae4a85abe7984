"""Normalise the nested records into flat tables that any SQL tool can join.

``records`` has one row per record with a unique ``record_key``. Each array column becomes a table of the same name with
one row per element: the ``record_key``, the 1-based ``position``, and the element's struct fields or its ``value``.
``dimensions`` describes each ``dim_id`` in ``scores``. All tables are published in one commit, so their join keys are
always consistent.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from newsgraph.functions.values import non_empty, sum_or_zero
from newsgraph.operators.materialise import materialise_as_table
from newsgraph.parsing.codebook import (
    parse_codebook,
    read_codebook_file,
    drop_header_lines,
)
from newsgraph.schema import (
    CODEBOOK_ENTRY_SCHEMA,
    INT,
    LONG,
    RECORD_SCHEMA,
    concat_schemas,
    struct,
)
from newsgraph.sources.commits import WRITE_NO, CommitLog
from newsgraph.sources.filesystem import Folder, output_folder
from newsgraph.sources.tables import Tables, read_articles

_CONCURRENT_WRITES = 4


def _as_struct_type(name: str, dtype: DataType) -> StructType:
    return dtype if isinstance(dtype, StructType) else struct(**{name: dtype})


_ARRAY_ELEMENT_TYPES = {
    column.name: column.dataType.elementType
    for column in RECORD_SCHEMA
    if isinstance(column.dataType, ArrayType)
}
_NON_ARRAY_TYPES = {
    column.name: column.dataType
    for column in RECORD_SCHEMA
    if column.name not in _ARRAY_ELEMENT_TYPES
}

FLAT_TABLES = {
    "records": concat_schemas(
        struct(record_key=LONG),
        *(_as_struct_type(name, dtype) for name, dtype in _NON_ARRAY_TYPES.items()),
    ),
    **{
        name: concat_schemas(
            struct(record_key=LONG, position=INT), _as_struct_type("value", dtype)
        )
        for name, dtype in _ARRAY_ELEMENT_TYPES.items()
    },
    "dimensions": CODEBOOK_ENTRY_SCHEMA,
}


def _flatten_column_sql(name: str, dtype: DataType) -> str:
    return f"{name}.*" if isinstance(dtype, StructType) else name


def _flatten(records: DataFrame, codebook_lines: DataFrame) -> dict[str, DataFrame]:
    # The surrogate keys depend on partitioning, so materialise them before deriving multiple tables.
    keyed = materialise_as_table(
        records.withColumn("record_key", F.monotonically_increasing_id())
    )
    flat_tables = {
        "records": keyed.selectExpr(
            "record_key",
            *(
                _flatten_column_sql(name, dtype)
                for name, dtype in _NON_ARRAY_TYPES.items()
            ),
        )
    }
    for name, dtype in _ARRAY_ELEMENT_TYPES.items():
        exploded = keyed.selectExpr(
            "record_key", f"posexplode({name}) AS (position, value)"
        )
        flat_tables[name] = exploded.selectExpr(
            "record_key",
            "position + 1 AS position",
            _flatten_column_sql("value", dtype),
        )
    valid_entries = parse_codebook(drop_header_lines(codebook_lines)).filter("is_valid")
    first_entry = F.min_by(F.struct(*CODEBOOK_ENTRY_SCHEMA.names), "line_id").alias(
        "entry"
    )
    return flat_tables | {
        "dimensions": valid_entries.groupBy("dim_id").agg(first_entry).select("entry.*")
    }


def register_flat_tables(spark: SparkSession, uri: str) -> dict[str, DataFrame]:
    """Register the latest flat tables published at ``uri`` as temporary views under their names, and return them."""
    write_no = CommitLog(Folder(spark, uri)).snapshot().last
    if write_no < 0:
        raise FileNotFoundError(f"nothing has been published at {uri}")
    folder = f"{uri}/{WRITE_NO}={write_no}"
    flat_tables = {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in FLAT_TABLES.items()
    }
    for name, df in flat_tables.items():
        df.createOrReplaceTempView(name)
    return flat_tables


def _summarise(flat_tables: dict[str, DataFrame]) -> DataFrame:
    def union_tables(exprs: dict[str, str]) -> DataFrame:
        dfs = (
            flat_tables[name].selectExpr(f"'{name}' AS table_name", expr)
            for name, expr in exprs.items()
        )
        return reduce(DataFrame.union, dfs)

    # All elements of an array belong to the same document, so only the first needs to be joined to its record.
    first_element_keys = dict.fromkeys(
        _ARRAY_ELEMENT_TYPES, "if(position = 1, record_key, NULL)"
    )
    rows = union_tables(
        {"records": "record_key", **first_element_keys, "dimensions": "NULL"}
    )
    with_documents = rows.join(
        flat_tables["records"].filter(non_empty("doc_id")), "record_key"
    )
    by_dimension = union_tables({"scores": "dim_id", "dimensions": "dim_id"}).groupBy(
        "dim_id"
    )
    dimension_stats = by_dimension.agg(
        F.collect_set("table_name").alias("holders"), F.count("*").alias("rows")
    )
    metrics = [
        rows.groupBy("table_name").agg(F.count("*").alias("row_count")),
        with_documents.groupBy("table_name").agg(
            F.count_distinct("doc_id").alias("documents")
        ),
        dimension_stats.filter("size(holders) = 1").selectExpr(
            "holders[0] AS table_name", "rows AS unmatched_rows"
        ),
    ]
    table_names = (
        flat_tables["records"]
        .sparkSession.range(1)
        .select(F.explode(F.lit(list(flat_tables))).alias("table_name"))
    )
    table = F.col("table_name")
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metrics,
            table_names,
        )
        .groupBy("table_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.when(table != "dimensions", sum_or_zero("documents")).alias("documents"),
            F.when(
                table.isin("scores", "dimensions"), sum_or_zero("unmatched_rows")
            ).alias("unmatched_rows"),
        )
    )


def publish_flat_tables(
    spark: SparkSession, tables: Tables, codebook_file: str, output: str | None = None
) -> DataFrame:
    """Overwrite the flat tables at ``output``, register them as temporary views, and return a summary.

    The summary has each table's row count and distinct document count. For ``scores`` and ``dimensions`` it also
    counts the rows whose ``dim_id`` has no match in the other table.
    """
    root = output_folder(spark, output)
    flat_tables = _flatten(
        read_articles(spark, tables, spread=True),
        read_codebook_file(spark, codebook_file),
    )
    with CommitLog(root).commit(replaces_all=True) as snapshot, ThreadPoolExecutor(
        _CONCURRENT_WRITES
    ) as pool:
        folder = root.child(f"{WRITE_NO}={snapshot.last}")
        for future in [
            pool.submit(df.write.parquet, folder.child(name).uri)
            for name, df in flat_tables.items()
        ]:
            future.result()
    return _summarise(register_flat_tables(spark, root.uri))
