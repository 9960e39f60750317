"""Only rows whose key may repeat are sorted and shuffled whole."""

import datetime as dt

from pyspark.sql import functions as F

from spokeflow.operators.fact import first_passing
from spokeflow.operators.repeats import split_repeated
from spokeflow.plans import warehouse
from spokeflow.specs import RENTALS

DAY = dt.datetime(2024, 5, 1, 5)


def cleaned_rentals(spark):
    """Made-up rentals: 3,000 delivered once, one in both batches, one twice in a batch, three without id."""
    rows = [(1, f"R{i}", "1.00") for i in range(3000)]
    rows += [(1, "twice", "2.00"), (2, "twice", "3.00"), (2, "same batch", "4.00"), (2, "same batch", "5.00"),
             (1, None, "6.00"), (1, None, "7.00"), (2, None, "8.00")]
    frame = spark.createDataFrame(rows, "_seq int, rental_id string, price string")
    fixed = {"user_id": "U1", "bike_id": "B1", "start_station_id": "S1", "start_time": "2024-05-01 04:00:00",
             "duration_sec": "60", "distance_km": "1.5"}
    loaded = F.lit(DAY).cast("timestamp_ntz") + F.make_dt_interval(F.col("_seq"))
    return frame.withColumns({
        "_as_of": loaded, "_loaded_at": loaded, "_load_id": F.concat(F.lit("ld-"), "_seq"),
        "_source_file": F.lit("rentals_inc.csv"), "_is_inc": F.lit(1),
        **{c: F.lit(fixed.get(c)).cast("string") for c in RENTALS.columns if c not in ("rental_id", "price")}})


def test_split_keeps_every_row_and_all_repeated_keys_together(spark):
    rows = cleaned_rentals(spark)
    once, rest = split_repeated(rows, "rental_id")
    assert once.columns == rest.columns == rows.columns
    assert once.count() + rest.count() == 3007
    assert once.where("rental_id is null or rental_id in ('twice', 'same batch')").isEmpty()
    assert rest.count() < 20


def test_rentals_delivered_once_are_not_compared(spark, monkeypatch):
    compared, latest = [], warehouse.latest_per_key

    def counted(rows, *rest):
        compared.append(rows.count())
        return latest(rows, *rest)

    monkeypatch.setattr(warehouse, "latest_per_key", counted)
    for all_batches in (False, True):
        kept = warehouse.kept_rows(cleaned_rentals(spark), RENTALS, all_batches)
        assert sorted(kept.where("rental_id is null or rental_id not like 'R%'")
                      .select("_seq", F.coalesce("rental_id", F.lit("none")), "price").collect()) == [
            (1, "none", 7.0), (1, "twice", 2.0), (2, "none", 8.0), (2, "same batch", 5.0), (2, "twice", 3.0)]
        assert kept.count() == 3005
        newest = {r["rental_id"]: r["price"] for r in warehouse.validated_table(kept, RENTALS).collect()}
        assert len(newest) == 3003 and (newest["twice"], newest[None], newest["R7"]) == (3.0, 8.0, 1.0)
        first = {r["rental_id"]: r["price"] for r in first_passing(kept).collect()}
        assert len(first) == 3002 and (first["twice"], first["same batch"], first["R7"]) == (2.0, 5.0, 1.0)
    assert max(compared) < 20
