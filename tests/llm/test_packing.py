import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.packing import pack_codes, unpack_codes

BOUNDARY_VALUES = [
    0,
    57_343,
    57_344,
    65_535,
    65_536,
    2**21 - 257,
    2**21 - 256,
    2**21,
    2**63 - 1,
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 2**22)), min_size=1
    )
)
def test_pack_codes_round_trips_each_row_for_all_code_widths(rows):
    packed = pack_codes(
        np.array(sum(rows, []), np.int64), lengths_to_offsets(list(map(len, rows)))
    )
    assert [
        unpack_codes(packed.slice(i, 1))[0].tolist() for i in range(len(rows))
    ] == rows
