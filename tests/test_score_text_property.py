"""The positional split of frailty text agrees with a plain statement of the rule on arbitrary strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.functions.text import frailty_percentile_text, frailty_score_text


def score_rule(text):
    """Text before the first '(' (untrimmed); None without one."""
    if text is None or "(" not in text:
        return None
    return text[: text.index("(")]


def percentile_rule(text):
    """From two characters after the first '=' up to the first ')'; '' when empty, None when negative."""
    if text is None:
        return None
    e = text.find("=") + 1
    c = text.find(")") + 1
    length = c - e - 2
    if length < 0:
        return None
    return text[e + 1: e + 1 + length]


texts = st.one_of(st.none(), st.text(alphabet="0123456789.,() =pcté", max_size=24))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_split_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, Value string")
    got = df.select("i", frailty_score_text("Value").alias("s"), frailty_percentile_text("Value").alias("p")).collect()
    assert {r["i"]: (r["s"], r["p"]) for r in got} == {
        i: (score_rule(v), percentile_rule(v)) for i, v in enumerate(values)
    }


def test_known_shapes(spark):
    values = ["0.21 (pct = 85)", "0.21(pct=85)", "0.21 (pct = )", "0,21 (pct = 85)", "0.21 (pct = 85) note (x)"]
    df = spark.createDataFrame([(v,) for v in values], "Value string")
    got = [tuple(r) for r in df.select(frailty_score_text("Value"), frailty_percentile_text("Value")).collect()]
    assert got == [(score_rule(v), percentile_rule(v)) for v in values]
    assert got[0] == ("0.21 ", "85") and got[3] == ("0,21 ", "85")
