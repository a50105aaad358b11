from random import Random

from tests.builders import make_df
from wardcast.operators.box_join import join_overlapping

BOX_TYPE = "struct<min_lon: double, min_lat: double, max_lon: double, max_lat: double>"


def generate_boxes(seed: int) -> list[tuple]:
    """Generate bounding boxes from point-sized to global, many touching each other and grid cell boundaries."""
    rng = Random(seed)
    boxes = [(-180, -90, 180, 90), (180, 90, 180, 90), (0, 0, 0, 0)]
    for _ in range(300):
        step = rng.choice([22.5, 360 / 4**4, 360 / 4**8, 0.1, 1e-6])
        west = rng.randint(-4, 1) * step
        south = rng.randint(-4, 1) * step
        boxes.append(
            (
                west,
                south,
                west + rng.randint(0, 3) * step,
                south + rng.randint(0, 3) * step,
            )
        )
    return boxes


def test_join_returns_each_intersecting_pair_once(everything_hot):
    left_rows = list(enumerate(generate_boxes(1)))
    right_rows = list(enumerate(generate_boxes(2)))
    expected = [
        (i, j)
        for i, a in left_rows
        for j, b in right_rows
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    pairs_df = join_overlapping(
        make_df(f"i int, a {BOX_TYPE}", left_rows),
        "a",
        make_df(f"j int, b {BOX_TYPE}", right_rows),
        "b",
    )
    assert sorted(pairs_df.select("i", "j").collect()) == expected
