import os

import pytest

from tallyworks.plans import text
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (text.tokenize_words, text.WORDS_OF_LINES_SQL),
    (text.word_counts, text.WORD_COUNT_SQL),
    (text.word_count_top_k, text.WORD_COUNT_TOP_K_SQL),
    (text.running_word_total, text.RUNNING_WORD_TOTAL_SQL),
    (text.tokenize_space, text.SPACE_TOKENS_SQL),
    (text.tokenize_whitespace, text.WHITESPACE_TOKENS_SQL),
    (text.tokenize_whitespace_runs, text.WHITESPACE_RUN_TOKENS_SQL),
    (text.lines_with_prefix, text.LINES_WITH_PREFIX_SQL),
    (text.tumbling_word_count, text.TUMBLING_WORD_COUNT_SQL),
    (text.tumbling_word_count_lower, text.TUMBLING_WORD_COUNT_LOWER_SQL),
    (text.sliding_word_count, text.SLIDING_WORD_COUNT_SQL),
    (text.sliding_word_count_runs, text.SLIDING_WORD_COUNT_RUNS_SQL),
    (text.approx_distinct_words_per_window, text.DISTINCT_WORDS_PER_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))
