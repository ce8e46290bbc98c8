"""Delivered text files become lines with their place in the file."""

from kapflow.sources.files import load_statement_files


def load(spark, folder):
    return {(r["statement_id"], r["line_no"]): r["line"] for r in load_statement_files(spark, folder).collect()}


def test_lines_keep_everything_but_their_ends(spark, scratch):
    """The two statements are made up for the test."""
    with open(f"{scratch}/U1_2019-17.csv", "wb") as file:
        file.write("\ufeffA,\"x\r\n\r\n y\" \rz\r\nÄ,\n".encode())
    with open(f"{scratch}/18.csv", "wb") as file:
        file.write(b"no line feed at the end")
    assert load(spark, scratch) == {
        (17, 1): 'A,"x', (17, 2): "", (17, 3): ' y" \rz', (17, 4): "Ä,", (18, 1): "no line feed at the end"}


def test_a_file_read_in_many_blocks_is_numbered_without_gaps(spark, scratch):
    with open(f"{scratch}/5.csv", "w") as file:
        file.writelines(f"{i},{'x' * (i % 50)}\n" for i in range(1, 5001))
    with open(f"{scratch}/6.csv", "w") as file:
        file.writelines(f"{i}\n" for i in range(1, 101))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        got = load(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5100
    assert all(line.split(",")[0] == str(line_no) for (_, line_no), line in got.items())
