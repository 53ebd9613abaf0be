from ferry.llm.repeated_lines import remove_repeated_lines


def _left(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in remove_repeated_lines(docs).orderBy("doc_id").collect()]


def test_a_run_that_overlaps_itself_keeps_its_first_copy(spark):
    # Four lines of three words make a run of ten words or more.
    song = "\n".join(["la la la"] * 6)
    assert _left(spark, song) == [song]
    longer = "\n".join(["la la la"] * 9)
    assert _left(spark, longer) == ["\n".join(["la la la"] * 4)]
    assert _left(spark, song, song) == [song, ""]


def test_later_copies_go_within_and_across_documents(spark):
    run = "one two three four five\nsix seven eight nine ten"
    assert _left(spark, f"{run}\nand\n{run}", f"before\n{run}\nafter") == [f"{run}\nand", "before\nafter"]
