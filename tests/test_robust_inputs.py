"""Odd but valid inputs: large and unusual JSON, quoted markup, unusual URLs, reruns.  All made up for the tests."""

import json
from articleflow.operators.fetches import meta_markup
from articleflow.sources.envelopes import envelope_shape


def test_envelope_shapes():
    assert envelope_shape('{"articles":[]}] junk')[0] == "malformed"
    assert envelope_shape('{"articles":[]} {}')[0] == "malformed"
    assert envelope_shape('{"articles":[], "x": NaN}')[0] == "malformed"
    assert envelope_shape('{"session_id":"a","session_id":"b","articles":[]}')[:2] == ("envelope", "b")
    assert envelope_shape(None)[0] == "malformed"
    assert envelope_shape('[{"tags":["x",1]}, null]')[-1] == [{"tags": '["x",1]'}, None]
