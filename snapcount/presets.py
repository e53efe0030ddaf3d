"""Parameters of the two play-prediction studies.

The batch study trains trees and boosted trees on eight situation
columns; the forest study trains a random forest on seven features that
include team codes and scores a live feed. Both split past seasons from
the latest one on the ten-digit game id, whose first four digits are the
calendar year.
"""

# The four play classes of the batch study, in alphabetical order.
STUDY_CLASSES = ("field_goal", "pass", "punt", "run")

# The four play classes of the forest study's export, which spells the
# field goal with a hyphen; alphabetical order.
FOREST_CLASSES = ("field-goal", "pass", "punt", "run")

# Batch study keeps games strictly after this id (2015 season on).
STUDY_SEASON_CUT = 2015000000
# Forest study keeps games strictly after this id (2014 season on).
FOREST_SEASON_CUT = 2014000000
# Train is strictly below, test strictly above; the cut itself is in neither.
HOLDOUT_CUT = 2018000000

# Legacy team codes and the codes their franchises use today.
LEGACY_TEAM_CODES = {"JAC": "JAX", "STL": "LA", "SD": "LAC"}

# Columns the batch study keeps, in its order (game_id and down before encoding).
STUDY_COLUMNS = (
    "game_id",
    "play_type",
    "half_seconds_remaining",
    "down",
    "ydstogo",
    "yardline_100",
    "score_differential",
    "posteam_timeouts_remaining",
)

# The eight model features of the batch study, in training order.
STUDY_FEATURES = (
    "half_seconds_remaining",
    "down_2",
    "down_3",
    "down_4",
    "ydstogo",
    "yardline_100",
    "score_differential",
    "posteam_timeouts_remaining",
)

# The four situation measures profiled by class.
SITUATION_MEASURES = ("half_seconds_remaining", "ydstogo", "yardline_100", "score_differential")

# Raw play-by-play column -> trimmed export column of the forest study.
FOREST_TRIM_COLUMNS = (
    ("game_id", "game_id"),
    ("posteam", "pos_team"),
    ("defteam", "def_team"),
    ("yardline_100", "yardline_100"),
    ("ydstogo", "yds_till_first"),
    ("half_seconds_remaining", "half_sec_remaining"),
    ("score_differential", "score_differential"),
    ("posteam_timeouts_remaining", "pos_team_timeouts"),
    ("play_type", "label"),
)

# Score-difference bucket edges of the forest study: single possession,
# two possessions, more; left-closed.
SCORE_BUCKET_SPLITS = (float("-inf"), -14.0, -7.0, 7.0, 14.0, float("inf"))

# The seven forest features, in assembled order.
FOREST_FEATURES = (
    "pos_team_index",
    "def_team_index",
    "yardline_100",
    "yds_till_first",
    "half_sec_remaining",
    "score_diff_bucket",
    "pos_team_timeouts",
)

# Random forest settings of the forest study.
FOREST_TREES = 30
FOREST_DEPTH = 7
FOREST_SEED = 42
