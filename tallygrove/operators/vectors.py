"""Sparse MLlib vectors with one dimension per feature, built without Python UDFs."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallygrove.operators.joins import lookup
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.records import all_present


def sparse_vectors(
    df: DataFrame, key: str, feature_col: str, value_col: str
) -> DataFrame:
    """Build a sparse `features` vector per `key`. Expects at most one value per key and feature.

    Dimensions are the distinct features in sorted order. A row with a null feature keeps its key
    in the output but adds no vector entry.
    """
    counts = df.filter(all_present(feature_col)).groupBy(feature_col).count()
    feature_index = number_rows(counts, [feature_col], "dimension")
    entry = struct((col("dimension") - 1).alias("index"), col(value_col).alias("value"))
    entries = sort_array(collect_list(when(all_present("dimension"), entry)))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(max(feature_index.count(), 1)).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    # No built-in function constructs a sparse vector, but `from_json` parses its serialized form.
    vector_json = to_json(struct(vector_struct.alias("features")))
    parsed = from_json(vector_json, StructType().add("features", VectorUDT()))
    indexed = lookup(df, feature_index, [feature_col], size="count")
    return indexed.groupBy(key).agg(parsed["features"].alias("features"))
