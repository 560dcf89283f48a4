"""Test the MessagePack and pickle decoders. The corrupt and malicious payloads are synthetic."""

import os
import pickle

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshed.sources.binary import unpack_messagepack, unpickle
from tests.samples import pack

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.floats(allow_nan=False)
SCALARS = st.none() | st.booleans() | st.text() | NUMBERS
VALUES = st.recursive(
    SCALARS, lambda children: st.lists(children) | st.dictionaries(st.text(), children)
)

ENCODINGS = {
    "7f": 127,
    "e0": -32,
    "ccff": 255,
    "cd0100": 256,
    "ce00010000": 65536,
    "cfffffffffffffffff": 2**64 - 1,
    "d080": -128,
    "d18000": -32768,
    "d280000000": -(2**31),
    "ca3fc00000": 1.5,
    "a2d18f": "я",
    "d90161": "a",
    "da000161": "a",
    "c40200ff": b"\x00\xff",
    "92c2c0": [False, None],
    "dd0000000101": [1],
    "81a16101": {"a": 1},
    "df00000001a16190": {"a": []},
    "92d6ff0000000107": [b"\xff\x00\x00\x00\x01", 7],
    "92c70105aa07": [b"\x05\xaa", 7],
}


@pytest.mark.parametrize("encoded", ENCODINGS)
def test_decodes_every_messagepack_type(encoded):
    assert unpack_messagepack(bytes.fromhex(encoded)) == ENCODINGS[encoded]


@settings(deadline=None, database=None)
@given(VALUES)
def test_messagepack_round_trip(value):
    assert unpack_messagepack(pack(value)) == value


def test_messagepack_rejects_truncated_invalid_or_trailing_bytes():
    payload = pack(
        [{"title": "Дюны", "rating": 4.5, "pages": 70000, "tags": [None, "last"]}]
    )
    for corrupt_payload in [
        payload + b"\x00",
        b"\xc1",
        *(payload[:end] for end in range(len(payload))),
    ]:
        with pytest.raises(ValueError):
            unpack_messagepack(corrupt_payload)


@pytest.mark.parametrize("protocol", range(6))
def test_unpickle_blocks_code_execution(tmp_path, protocol):
    class MaliciousPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "ran"),)

    assert unpickle(pickle.dumps([{"price": 5}], protocol)) == [{"price": 5}]
    with pytest.raises(pickle.UnpicklingError, match="mkdir"):
        unpickle(pickle.dumps([{"price": MaliciousPayload()}], protocol))
    assert not (tmp_path / "ran").exists()


def test_pickled_dataframe_requires_trusted_flag_and_returns_builtin_types():
    payload = pickle.dumps(
        pd.DataFrame({"title": ["", np.nan], "price": [np.nan, 500]})
    )
    with pytest.raises(pickle.UnpicklingError):
        unpickle(payload)
    records = unpickle(payload, trusted=True)
    assert records == [{"title": "", "price": None}, {"title": None, "price": 500}]
    assert type(records[1]["price"]) is int
