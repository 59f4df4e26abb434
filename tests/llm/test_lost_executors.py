"""The operators with several passes must not count on anything that an executor holds."""

import pytest

from tests.comparing import assert_same_result
from tests.test_lost_executors import simulate_executor_loss
from tillstream.llm import queries
from tillstream.sources import files


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.archived_pages,
        queries.duplicate_classes,
        queries.packed_pieces,
    ],
    ids=lambda query: query.__name__,
)
def test_a_loss_before_every_write_changes_nothing(
    spark, small_dir, monkeypatch, query
):
    undisturbed = query(spark, small_dir).toArrow()
    make_folder = files.make_folder

    def lose_data_and_make_folder(*arguments, **options):
        simulate_executor_loss(spark)
        make_folder(*arguments, **options)

    monkeypatch.setattr(files, "make_folder", lose_data_and_make_folder)
    result = query(spark, small_dir)
    simulate_executor_loss(spark)
    assert_same_result(result, undisturbed)
