"""Tests for jobs whose tasks fail after emitting their rows, simulating executor loss."""

from blotter.operators.mail import parse_messages
from blotter.plans.mail_corpus import MailExports
from blotter.sources.tables import read_table
from tests.helpers import fail_first_attempt


def test_task_retry_does_not_duplicate_or_double_count_exported_rows(
    spark, odd_dir, tmp_path
):
    exports = MailExports(spark, str(tmp_path))
    files_df = read_table(spark, odd_dir, "mail_files")
    n_written = exports.write_basic(parse_messages(fail_first_attempt(files_df)))
    assert (
        n_written
        == exports.basic().count()
        == parse_messages(files_df).filter("reason IS NULL").count()
    )
