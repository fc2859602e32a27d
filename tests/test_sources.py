"""Tables are read with their declared schema, and a changed stored type is caught even after a check passed."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.sources import stores
from cohortkit.sources.tables import SchemaMismatchError, read_table


def test_changed_table_is_checked_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/procedure_fact.parquet"
    good = spark.createDataFrame([(1, 2, 20220101, "CT Chest")],
                                 "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey int, ProcedureName string")
    good.write.parquet(path)
    assert read_table(spark, root, "procedure_fact").count() == 1
    assert read_table(spark, root, "procedure_fact").count() == 1

    # The same table rewritten upstream with the date key as text.
    bad = spark.createDataFrame([(1, 2, "20220101", "CT Chest")],
                                "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey string, ProcedureName string")
    bad.write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, root, "procedure_fact")


def test_generated_tables_match_declared_schemas(spark, sf0001, odd):
    from cohortkit.sources.schemas import TABLE_NAMES
    for root in (sf0001, odd):
        for name in TABLE_NAMES:
            assert read_table(spark, root, name).schema.simpleString()


@pytest.mark.parametrize("columns", [
    "PatientKey int, ProcedureKey bigint, ProcedureDateKey int, ProcedureName string",
    "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey int",
    "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey int, ProcedureName string, Note string",
])
@pytest.mark.parametrize("place", ["part-0", "part-9"])
def test_one_deviating_part_file_fails_the_read(spark, columns, place):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = "PatientKey bigint, ProcedureKey bigint, ProcedureDateKey int, ProcedureName string"
    for name, shape in (("part-5", good), (place, columns)):
        row = (1, 2, 20220101, "CT Chest", "x")[:len(shape.split(","))]
        spark.createDataFrame([row], shape).toPandas().pipe(lambda pdf, shape=shape, name=name: to_file(pdf, shape, f"{root}/procedure_fact.parquet", name))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, root, "procedure_fact")


def to_file(rows, shape, folder, name):
    """Write rows as one Parquet file with the column types of `shape`."""
    os.makedirs(folder, exist_ok=True)
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(column.split()[0], kinds[column.split()[1]]) for column in shape.split(", ")])
    pq.write_table(pa.Table.from_pandas(rows, schema=schema, preserve_index=False).replace_schema_metadata(), f"{folder}/{name}.parquet")


def test_a_cluster_without_a_shared_folder_is_an_error():
    def session(settings):
        return SimpleNamespace(conf=SimpleNamespace(get=settings.get), sparkContext=SimpleNamespace(
            master="spark://host", getCheckpointDir=lambda: None, setCheckpointDir=folders.append))

    def frame(settings):
        return SimpleNamespace(sparkSession=session(settings), checkpoint=lambda eager: "written")

    folders = []
    with pytest.raises(RuntimeError, match="no shared folder"):
        stores.materialize(frame({}))
    assert stores.materialize(frame({stores.STORE_CONF: "/shared/store"})) == "written"
    assert folders == ["/shared/store/checkpoints"]
