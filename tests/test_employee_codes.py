"""Employee codes stay gap-free when one office's hires are numbered in many chunks."""

from keyhaven.operators import changes


def test_one_office_over_many_chunks(spark):
    hires = spark.range(500).selectExpr("id * 7 as change_id", "id as employee_id", "id % 2 + 1 as office_id")
    office = spark.createDataFrame([(1, "HQ"), (2, "HQ")], "office_id long, office_code string")
    stored = spark.createDataFrame([("HQ-0041",), ("HQ-x",), (None,)], "employee_code string")
    got = changes.assign_employee_codes(hires.repartition(5), stored, office, "change_id", chunk=64)
    codes = [r["employee_code"] for r in got.orderBy("change_id").collect()]
    assert codes == [f"HQ-{n:04d}" for n in range(42, 542)]
