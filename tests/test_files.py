"""Text and numbers come back unchanged from CSV files."""

import random
from collections import Counter

import pytest

from salesforge.plans import layers
from salesforge.schema import RAW_SCHEMA
from salesforge.sources import files
from salesforge.sources.quoted_csv import read_fields

# Made-up text that is hard to store in a CSV.
TEXTS = ["A\nB", "A\rB", "A\r\nB", 'say "x"', '"', "a\\b", "\\", "\\N", "\\\\N", "", " a ", "a,b", "NULL", "é", None]


def test_report_csv_keeps_any_text(spark, scratch_dir):
    df = spark.createDataFrame([(t, float(i)) for i, t in enumerate(TEXTS)], "Product_Category string, Total_Ventas double")
    files.write_report_csv(df, f"{scratch_dir}/kpi")
    back = files.read_report_csv(spark, f"{scratch_dir}/kpi", df.schema)
    assert [r[0] for r in back.orderBy("Total_Ventas").collect()] == TEXTS


def test_bronze_from_plain_csv(spark, scratch_dir):
    lines = [
        "Date,Product_Category,Price,Discount,Customer_Segment,Marketing_Spend,Units_Sold",
        '01-01-2023,"Toys, ""big""",10.5,NaN,"a\nb",1e2,3',
        ",,,,,,",
        "01-01-2023,NULL, 1,12d,\\N,Inf,3.5",
    ]
    with open(f"{scratch_dir}/sales.csv", "w", newline="") as out:
        out.write("\n".join(lines))
    rows = layers.build_bronze_from_csv(spark, f"{scratch_dir}/sales.csv", f"{scratch_dir}/bronze").output.collect()
    assert rows[0].Product_Category == 'Toys, "big"' and rows[0].Customer_Segment == "a\nb" and rows[0].Marketing_Spend == 100.0
    assert rows[0].Discount != rows[0].Discount
    assert tuple(rows[1]) == (None,) * 7
    assert tuple(rows[2]) == ("01-01-2023", "NULL", None, None, "\\N", None, None)
    with pytest.raises(files.MissingLayerError):
        files.read_raw_csv(spark, f"{scratch_dir}/none.csv", RAW_SCHEMA)


def one_task_rows(spark, path, names):
    """The rows as Spark's own reader gives them, one task per file."""
    schema = ", ".join(f"{n} string" for n in names)
    return spark.read.options(header="true", quote='"', escape='"', multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").schema(schema).csv(path)


def made_up_csv(path, rows, end, stray=""):
    rnd = random.Random(rows)
    words = ["a", "b c", "", " x ", "é", "1,5", 'say ""hi""', f"one{end}two", f"{end}{end}", '""', f'""{end}""", ""'.replace('""",', '"" ,'), "long " * 30]
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(f'k,"head{end}er",t{end}')
        for i in range(rows):
            quoted = lambda w: f'"{w}"' if rnd.random() < 0.3 or set(w) & set('",\n\r') else w
            out.write(f"{i},{quoted(rnd.choice(words))},{quoted(rnd.choice(words))}{end}" + rnd.choice(["", "", end]))
        out.write(stray)


@pytest.mark.parametrize("bytes_per_task", [5000, 1 << 27])
def test_split_files_give_the_same_rows(spark, scratch_dir, bytes_per_task):
    made_up_csv(f"{scratch_dir}/a.csv", 3000, "\n")
    made_up_csv(f"{scratch_dir}/b.csv", 900, "\r\n")
    made_up_csv(f"{scratch_dir}/stray quote.csv", 200, "\n", stray='7,5" pipe,x\n8,y,z\n')
    made_up_csv(f"{scratch_dir}/stray pair.csv", 200, "\n", stray='7,5" pipe,6" pipe\n8,y,z\n')
    made_up_csv(f"{scratch_dir}/header only.csv", 0, "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_task)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        got = read_fields(spark, scratch_dir, ["k", "u", "v"])
        rows = Counter(tuple(v or None for v in r) for r in got.collect())
        tasks = spark.read.text(f"{scratch_dir}/a.csv").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert rows == Counter(tuple(v or None for v in r) for r in one_task_rows(spark, scratch_dir, ["k", "u", "v"]).collect())
    assert tasks > 20 or bytes_per_task > 5000


def test_lines_are_not_shuffled_to_their_byte_range(spark, scratch_dir):
    made_up_csv(f"{scratch_dir}/a.csv", 100, "\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the lines were many
    try:
        plan = read_fields(spark, scratch_dir, ["k", "u", "v"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
