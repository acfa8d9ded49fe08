"""Schema mapping for source tables with different column names and types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from covermart.sources.schemas import ALL_SCHEMAS, SchemaMismatchError


def bind_source(
    spark: SparkSession, source: str, table: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read ``table`` conformed to the declared schema of ``source``, without modifying the table.

    ``column_mapping`` maps declared names to stored names where they differ. Strings that cannot be
    parsed as the declared type become null, numbers round half away from zero to their declared
    scale, and no rows are dropped. A missing column raises ``SchemaMismatchError``.
    """
    df = spark.table(table)
    declared_schema = ALL_SCHEMAS[source]
    index_by_name = {name.lower(): index for index, name in enumerate(df.columns)}
    stored_names = {
        name: column_mapping.get(name, name) for name in declared_schema.names
    }
    errors = [
        f"{source} has no column {name} to map"
        for name in column_mapping
        if name not in stored_names
    ]
    errors += [
        f"{table}.{stored_name} is missing, needed as {source}.{name}"
        for name, stored_name in stored_names.items()
        if stored_name.lower() not in index_by_name
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    projection = []
    for field in declared_schema:
        index = index_by_name[stored_names[field.name].lower()]
        column = _cast_to_declared_type(
            df[index], df.schema[index].dataType, field.dataType
        )
        projection.append(column.alias(field.name))
    return df.select(projection)


def _cast_to_declared_type(
    column: Column, stored_type: DataType, declared_type: DataType
) -> Column:
    # Casting directly to an integer would truncate instead of rounding.
    needs_rounding = isinstance(declared_type, IntegralType) and not isinstance(
        stored_type, IntegralType
    )
    for target_type in (
        [DecimalType(38, 0), declared_type] if needs_rounding else [declared_type]
    ):
        column = (
            column.try_cast(target_type)
            if isinstance(stored_type, StringType)
            else column.cast(target_type)
        )
    return column
