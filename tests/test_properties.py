"""Property tests of the text functions on generated inputs."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cumulus.functions import replies as rf
from cumulus.functions.dates import day_key
from tests import reply_rules as ref

SETTINGS = settings(max_examples=40, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-1000, 1000) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner,
                                                                 max_size=3),
    max_leaves=6)
wrappers = st.sampled_from(["{}", "```json\n{}\n```", "```\n{}```", "Voici:\n{}\nFin.",
                            '{{"rows": {}}}'])


@SETTINGS
@given(st.lists(json_values, max_size=4), wrappers)
def test_wrapped_arrays_are_recovered(spark, arr, wrapper):
    text = wrapper.format(json.dumps(arr))
    got = spark.createDataFrame([(text,)], "t string").select(
        rf.extract_json_array("t").alias("a")).first().a
    expected = ref.extract(text)
    assert (None if got is None else json.loads(got)) == expected


@SETTINGS
@given(st.text(max_size=30))
def test_day_key_never_raises_and_agrees(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(day_key("t").alias("k")).first().k
    assert got == ref.day_key(text)


@pytest.mark.parametrize("text", ["", "   ", "```", "```json", "[", "]", "][", "[]"])
def test_extract_edge_texts(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(
        rf.extract_json_array("t").alias("a")).first().a
    expected = ref.extract(text)
    assert (None if got is None else json.loads(got)) == expected
