"""Token blocks from folders of text files, with files that Spark reads in several pieces."""

import re

import pytest

from quillspark.operators import corpus as C
from quillspark.plans.corpus import corpus_folder_job

WORDS = {"a": 10, "b": 11, "É": 12}


def plain_blocks(files, block_len, group_lines):
    """Blocks of files given in their order."""
    lines = [line for text in files for line in re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text)) if text]
    want = []
    for g in range(0, len(lines), group_lines):
        ids = [i for line in lines[g : g + group_lines] for i in [1, *(WORDS.get(w, 0) for w in re.findall(r"[^ \t\r\n]+", line))]]
        want += [(g // group_lines, b, ids[b * block_len : (b + 1) * block_len]) for b in range(len(ids) // block_len)]
    return want


@pytest.mark.parametrize("piece_bytes", ["128m", "900"])
def test_blocks_follow_file_number_and_line(spark, tmp_path, piece_bytes):
    files = {
        "10.txt": "".join(f"a b {k} {'É ' * (k % 5)}\n" for k in range(2500)),
        "9-part.txt": "b\r\n\r\n a\ra \t b b\x0bz\n\n",
        "2.txt": "no line end b",
        "3.txt": "",
        "notes.txt": "last a\n",
    }
    (tmp_path / "in/more").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "in" / ("more" if name == "2.txt" else "") / name).write_bytes(text.encode())
    vocabulary = spark.createDataFrame(list(WORDS.items()), "token string, token_id int")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, piece_bytes)
    try:
        got = corpus_folder_job(spark, {"train": str(tmp_path / "in"), "eval": str(tmp_path / "in/more")}, vocabulary, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set(setting, before)
    want = plain_blocks([files[n] for n in ("2.txt", "3.txt", "9-part.txt", "10.txt", "notes.txt")], C.BLOCK_LEN, C.GROUP_LINES)
    assert sorted((r.pack_group, r.block_no, r.input_ids) for r in got if r.split == "train") == want
    assert all(r.labels == r.input_ids and r.attention_mask == [1] * 32 for r in got)
    assert {r.split for r in got} == {"train"}  # the few ids of the other folder fill no block
    assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {"split=train"}


def test_encoding_of_odd_lines(spark):
    vocabulary = spark.createDataFrame([("a", 5)], "token string, token_id int")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \t"), (4, " a A\ra"), (5, "x" * 100_000 + " a")], "line_no int, text string")
    assert dict(map(tuple, C.encode_lines(rows, vocabulary, ["line_no"]).collect())) == {1: [1], 2: [1], 3: [1], 4: [1, 5, 0, 5], 5: [1, 0, 5]}
    assert C.encode_lines(rows.limit(0), vocabulary, ["line_no"]).count() == 0
