from datetime import date

from marketweave.operators.fx import fx_convert


def _bars(spark, rows):
    return spark.createDataFrame(
        [(t, d, 1.0, 1.0, 1.0, 1.0, None, 5.0) for t, d in rows],
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double",
    )


def test_leading_bars_take_first_matched_rate(spark):
    rates = spark.createDataFrame([(date(2024, 1, 2), 80.0), (date(2024, 1, 3), 81.0), (date(2024, 1, 5), None)], "rate_date date, close double")
    bars = _bars(spark, [("USD", date(2024, 1, 1)), ("USD", date(2024, 1, 4)), ("INR.NS", date(2024, 1, 4))])
    out = {(r.ticker, r.date): r for r in fx_convert(bars, rates).collect()}
    # The Jan 1 bar precedes every rate and takes the rate of the ticker's earliest matched bar (Jan 4 -> 81).
    assert out[("USD", date(2024, 1, 1))].fx_rate == 81.0
    assert out[("USD", date(2024, 1, 4))].close == 81.0
    assert out[("USD", date(2024, 1, 4))].volume == 5.0
    inr = out[("INR.NS", date(2024, 1, 4))]
    assert inr.fx_rate is None and inr.converted is False and inr.close == 1.0


def test_bars_after_last_rate_use_last_rate(spark):
    rates = spark.createDataFrame([(date(2024, 1, 2), 80.0)], "rate_date date, close double")
    out = fx_convert(_bars(spark, [("USD", date(2024, 3, 1))]), rates).collect()
    assert out[0].fx_rate == 80.0 and out[0].converted
