"""Each query against its reference SQL in DuckDB, on sf0.01 and the odd tables."""

import pytest

from tallyframe.plans import files, words
from tests.oracle import assert_same

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_job, words.WORD_COUNT_SQL),
    (words.map_reduce_word_count, words.WORD_COUNT_SQL),
    (words.tokens_by_position, words.TOKENS_BY_POSITION_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.word_partition, words.WORD_PARTITION_SQL),
    (words.whole_file_content, words.WHOLE_FILE_CONTENT_SQL),
    (words.text_file_length_check, words.TEXT_FILE_LENGTH_CHECK_SQL),
    (words.line_utf16_length, words.LINE_UTF16_LENGTH_SQL),
    (words.corpus_paths_union, words.CORPUS_PATHS_UNION_SQL),
    (words.file_sample, words.FILE_SAMPLE_SQL),
    (files.file_inventory, files.FILE_INVENTORY_SQL),
    (files.directory_usage, files.DIRECTORY_USAGE_SQL),
    (files.directory_listing, files.DIRECTORY_LISTING_SQL),
    (files.dataset_copy_append, files.DATASET_COPY_APPEND_SQL),
    (files.bytes_per_owner, files.BYTES_PER_OWNER_SQL),
    (files.mean_file_length_by_owner, files.MEAN_FILE_LENGTH_BY_OWNER_SQL),
    (files.largest_files, files.LARGEST_FILES_SQL),
    (files.empty_files, files.EMPTY_FILES_SQL),
    (files.file_size_mib, files.FILE_SIZE_MIB_SQL),
    (files.total_file_bytes, files.TOTAL_FILE_BYTES_SQL),
    (files.file_bytes_fold, files.FILE_BYTES_FOLD_SQL),
    (files.files_sorted_by_size, files.FILES_SORTED_BY_SIZE_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, which, query, sql):
    data_dir = f"{data_root}/{which}"
    assert_same(query(spark, data_dir), data_dir, sql)
