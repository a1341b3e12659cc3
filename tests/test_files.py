"""Jobs over folders of text files, with small and large splits."""

import os

import pytest

from marmot.plans import files


def _write(folder, texts):
    for name, text in texts.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)


@pytest.fixture(params=["40", "128MB"])
def splits(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_latest_record_wins(spark, scratch, splits):
    # made-up export files for the test
    _write(scratch, {
        "in/b 1+.txt": "{ Customer ID: 1, Salary: 5, Gender: male }, {Customer ID: 1,\n Salary: 6 }\n{ Customer ID: 2, Sal",
        "in/a.txt": "x { Customer ID: 1, Salary: 9 }\n{ Customer\n ID: 2,\nGender: n/a }\n{ Customer ID: x, Salary: 1 } {}",
        "in/deep/c.txt": "{ Customer ID: 3,\n\n Salary: 7, Salary: 8 }"})
    out = f"{scratch}/out"
    for _ in range(2):  # a rerun replaces both tables
        got = files.customers_from_export_files(spark, f"{scratch}/in", out=out, mode="overwrite")
        assert got.columns == ["customer_id", "salary", "gender", "file_name"]
        assert sorted(map(tuple, got.collect())) == [
            (1, "6", "?", "b 1+.txt"), (2, "?", "n/a", "a.txt"), (3, "7", "?", "deep/c.txt")]
        assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_other_fields(spark, scratch):
    _write(scratch, {"in/a.txt": "{ Part No: 7, Colour: red }, { Part No: 8 }"})
    got = files.customers_from_export_files(spark, f"{scratch}/in", "Part No", ["Colour", "Full Name"], "none")
    assert got.columns == ["part_no", "colour", "full_name", "file_name"]
    assert sorted(map(tuple, got.collect())) == [(7, "red", "none", "a.txt"), (8, "none", "none", "a.txt")]


def test_keywords(spark, scratch, splits):
    _write(scratch, {"in/a": "the cat, the mat\nthe cat", "in/b": "the dog\n", "in/c/d": " ,\n", "in/e": "the the Dog"})
    got = sorted(map(tuple, files.doc_keywords(spark, f"{scratch}/in").collect()))
    assert got == [("a", 1, "cat", 2, 1, 2.197225), ("a", 2, "mat", 1, 1, 1.098612), ("a", 3, "the", 3, 3, 0.0),
                   ("b", 1, "dog", 1, 1, 1.098612), ("b", 2, "the", 1, 3, 0.0),
                   ("e", 1, "Dog", 1, 1, 1.098612), ("e", 2, "the", 2, 3, 0.0)]
