import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfweld import cli
from shelfweld.llm import jobs, jobs_sql
from tests.llm.corpora import make_edge_case_texts
from tests.support import assert_tables_equal, read_rows

JOB_TO_SQL = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_strings: jobs_sql.REPEATED_STRINGS,
    jobs.seen_passages: jobs_sql.SEEN_PASSAGES,
}


@pytest.mark.parametrize("job", JOB_TO_SQL)
def test_cli_output_matches_reference_sql(spark, sample_data, tmp_path, job):
    texts = [row["text"] for row in read_rows(sample_data / "sf0.001", "documents")] + [
        text for _, text in make_edge_case_texts()
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    cli.main(
        [job.__name__, str(tmp_path), "--save", str(tmp_path / "result")],
        modules=[jobs],
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents)
            .sql(JOB_TO_SQL[job])
            .to_arrow_table()
        )
    assert_tables_equal(pq.read_table(tmp_path / "result"), expected)
