from tests.awkward import EDGE_CASE_GEOMETRIES
from tests.builders import (
    NOON,
    make_df,
    multipolygon,
    polygon,
    rectangle,
    make_feature_row,
)
from tests.checking import to_sorted_rows
from wardcast.operators.features import validate_features, get_current_features
from wardcast.plans.maps import feature_quarantine_log, feature_table, load_features
from wardcast.plans.viewports import find_shapes_in_view

SQUARE = polygon(rectangle(0, 0, 1, 1))


def test_rejects_invalid_geometries():
    uploads_df = make_df(
        "region_features",
        [
            make_feature_row(feature_id, "01", geometry)
            for feature_id, geometry in enumerate(EDGE_CASE_GEOMETRIES)
        ],
    )
    reasons = {row.reason for row in validate_features(uploads_df).collect()}
    assert reasons == {
        "no_geometry",
        "not_a_polygon",
        "structure",
        "open_ring",
        "out_of_range",
    }


def test_keeps_latest_valid_feature_per_code_across_loads(spark, tmp_path):
    store = feature_table(spark, f"{tmp_path}/store")
    quarantine = feature_quarantine_log(spark, f"{tmp_path}/bad")
    first_batch = [
        make_feature_row(1, "01", SQUARE),
        make_feature_row(2, "02", SQUARE),
        make_feature_row(3, None, SQUARE),
    ]
    second_batch = [
        make_feature_row(4, "01", polygon(rectangle(0, 0, 2, 2))),
        make_feature_row(5, "02", polygon(rectangle(0, 0, 200, 2))),
    ]
    for uploads in (first_batch, second_batch, first_batch):
        load_features(make_df("region_features", uploads), store, quarantine)
    assert to_sorted_rows(store.read().select("istat_id", "feature_id", "max_lon")) == [
        ("01", 4, 2.0),
        ("02", 2, 1.0),
    ]
    assert to_sorted_rows(quarantine.read().select("feature_id", "reason")) == [
        (3, "no_code"),
        (5, "out_of_range"),
    ]


def test_viewport_matches_only_intersecting_shapes():
    geometry = multipolygon(
        [rectangle(0, 0, 10, 10), rectangle(4, 4, 6, 6)],
        [[[20, 0], [30, 0], [20, 10], [20, 0]]],
    )
    intersecting = {
        "around everything": (-1, -1, 30, 10),
        "inside the area": (1, 1, 2, 2),
        "on the rim of the hole": (5, 5, 6, 5.5),
        "a point on the slanted edge": (25, 5, 25, 5),
        "across, with no corner inside": (-1, 1, 11, 2),
    }
    disjoint = {
        "in the hole": (4.5, 4.5, 5, 5),
        "between the parts": (12, 1, 18, 9),
        "past the slant": (26, 6, 29, 9),
    }
    case_names = [*intersecting, *disjoint]
    views = [
        (view_id, NOON, (intersecting | disjoint)[name], None, None, None)
        for view_id, name in enumerate(case_names)
    ]
    features_df = get_current_features(
        make_df("region_features", [make_feature_row(1, "01", geometry)])
    )
    matches = find_shapes_in_view(
        make_df("dashboard_views", views), features_df
    ).collect()
    assert {case_names[row.view_id]: row.fully_visible for row in matches} == {
        name: name == case_names[0] for name in intersecting
    }
