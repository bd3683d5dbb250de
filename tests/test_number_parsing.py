"""The strict integer and decimal parsers agree with a plain-Python statement
of the same rules on random short strings (property-based)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feed_model import as_bigint, as_finite
from reelstream.functions.numbers import parse_bigint, parse_finite_double

_text = st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,xNaIinf")), max_size=8)
_big = st.sampled_from(["9223372036854775807", "9223372036854775808", "-9223372036854775808",
                        "-9223372036854775809", "1" + "0" * 400, "." + "0" * 3, "+.5", "-0", "00"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(_text, _big), min_size=50, max_size=80))
def test_parsers_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select("t", parse_bigint(F.col("t")).alias("i"), parse_finite_double(F.col("t")).alias("d")).collect()
    for row in got:
        assert row.i == as_bigint(row.t), row
        assert row.d == as_finite(row.t), row
