import random
import re
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airtally.llm.__main__ import main
from airtally.llm.links import connected_components
from airtally.llm.shuffles import split_groups, workspace
from airtally.llm.tasks import iter_slices
from airtally.llm.words import NON_ALPHANUMERIC, WHITESPACE, split_words
from tests.support.compare import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aB É\t\n\x0b\x1c\xa0.9😀", max_size=12), min_size=2),
    st.booleans(),
)
def test_split_words_on_sliced_batch_matches_regex(texts, split_on_punctuation):
    separators = NON_ALPHANUMERIC if split_on_punctuation else WHITESPACE
    words = split_words(pa.array(texts)[1:], separators)
    decoded = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    )
    pattern = f"[^{re.escape(separators.decode())}]+"
    assert decoded.to_pylist() == [
        re.findall(pattern, text.replace("B", "b")) for text in texts[1:]
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 5_000_000, "", "b", "c" * 3_000_000, "d"])
    assert [(row_slice.start, row_slice.stop) for row_slice in iter_slices(texts)] == [
        (0, 1),
        (1, 4),
        (4, 5),
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (199, 100),
    ]
    with workspace(spark, "test") as materialize:
        roots = collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            )
        )
    assert roots == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]


def test_splits_only_skewed_groups_into_balanced_parts(spark):
    df = spark.range(3010).withColumn("key", col("id") < 3000)
    with workspace(spark, "test") as materialize:
        part_sizes = collect_sorted_rows(
            split_groups(df, ["key"], lit(1), 500, "id", materialize)
            .groupBy("key", "part")
            .count()
        )
    assert part_sizes[0] == (False, 0, 10)
    assert len(part_sizes) == 7 and all(
        400 < count < 600 for _, _, count in part_sizes[1:]
    )


def test_workspace_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace(spark, "brief") as materialize:
        assert materialize(spark.range(5)).count() == 5
        assert list(checkpoint_dir.glob("*-brief-*"))
    assert not list(checkpoint_dir.glob("*-brief-*"))


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    main(f"secret_spans --data {sample_dir} --save {tmp_path}/result".split())
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")
