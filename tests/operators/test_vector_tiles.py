import math
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.builders import make_df, polygon, rectangle, make_feature_row
from tests.plain import ring_area
from wardcast.operators.features import get_current_features
from wardcast.operators.vector_tiles import UNITS_PER_PIXEL, TILE_EXTENT, clip_to_tiles
from wardcast.plans.datasets import load_current_features
from wardcast.plans.tiling import ZOOMS, map_vector_tiles


def collect_tiles(geometry: str, zoom: int) -> dict[tuple[int, int], list]:
    features_df = get_current_features(
        make_df("region_features", [make_feature_row(1, "01", geometry)])
    )
    return {
        (row.tile_x, row.tile_y): row.polygons
        for row in clip_to_tiles(features_df, [zoom]).collect()
    }


def project_ring(ring: list, zoom: int) -> list[tuple[float, float]]:
    def to_mercator_y(lat: float) -> float:
        return min(
            1,
            max(
                0,
                0.5
                - math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
                / (2 * math.pi),
            ),
        )

    return [
        (
            (lon + 180) / 360 * 2**zoom * TILE_EXTENT,
            to_mercator_y(lat) * 2**zoom * TILE_EXTENT,
        )
        for lon, lat in ring
    ]


def test_clipped_polygon_areas_sum_to_feature_area(spark, data_dir):
    tiled_areas = defaultdict(float)
    for row in map_vector_tiles(spark, data_dir).collect():
        for rings in row.polygons:
            assert [ring_area(ring) > 0 for ring in rings] == [True] + [False] * (
                len(rings) - 1
            )
            assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
            assert all(
                0 <= coord <= row.extent
                for ring in rings
                for position in ring
                for coord in position
            )
            tiled_areas[row.istat_id, row.label_it, row.zoom] += sum(
                map(ring_area, rings)
            )

    for feature in load_current_features(spark, data_dir).collect():
        for zoom in ZOOMS:
            rings = [
                (n, project_ring(ring, zoom))
                for part in feature.polygons
                for n, ring in enumerate(part)
            ]
            expected_area = sum(
                abs(ring_area(ring)) * (-1 if n else 1) for n, ring in rings
            )
            perimeter = sum(
                math.dist(a, b) for _, ring in rings for a, b in pairwise(ring)
            )
            actual_area = tiled_areas.pop((feature.istat_id, feature.label_it, zoom))
            assert actual_area == pytest.approx(
                expected_area, abs=perimeter * UNITS_PER_PIXEL / 2 + UNITS_PER_PIXEL**2
            )
    assert not tiled_areas


def test_interior_tile_is_full_square_and_tile_inside_hole_is_omitted():
    tiles = collect_tiles(
        polygon(rectangle(-50, -30, 30, 30), rectangle(-1, -1, 24, 24)), zoom=4
    )
    ((square,),) = tiles[6, 7]
    assert (len(square), ring_area(square)) == (5, TILE_EXTENT**2)
    assert (8, 7) not in tiles


def test_simplification_drops_subpixel_detail_but_keeps_tiny_polygons():
    jagged_edge = [[1 + n / 1000, 1 + n % 2 / 10_000] for n in range(1000)]
    ((outline,),) = collect_tiles(
        polygon([*jagged_edge, [2, 5], [1, 5], jagged_edge[0]]), zoom=4
    )[8, 7]
    assert len(outline) == 5
    ((tiny_ring,),) = collect_tiles(
        polygon(rectangle(1, 1, 1.000001, 1.000001)), zoom=4
    )[8, 7]
    assert ring_area(tiny_ring) == UNITS_PER_PIXEL**2
