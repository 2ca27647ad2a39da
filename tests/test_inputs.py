import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from almoner.model.tables import BENEFICIARIES
from almoner.sources.inputs import Inputs
from tests import made_up

SCHEMA = pa.schema([(name, pa.string()) for name in BENEFICIARIES.columns])


def test_load_accepts_all_null_column_but_fails_if_any_file_lacks_a_column(
    spark, tmp_path
):
    table_dir = tmp_path / "raw_beneficiaries.parquet"
    table_dir.mkdir()
    table = pa.Table.from_pylist(
        [made_up.make_applicant(1, fraud_type_detected=None)], SCHEMA
    )
    for name in ("a", "z"):
        pq.write_table(table, table_dir / f"{name}.parquet")
    assert Inputs(spark, str(tmp_path)).loadable(BENEFICIARIES).count() == 2

    pq.write_table(table.drop_columns("fraud_type_detected"), table_dir / "m.parquet")
    with pytest.raises(
        ValueError, match="m.parquet lacks the columns fraud_type_detected"
    ):
        Inputs(spark, str(tmp_path)).loadable(BENEFICIARIES)
