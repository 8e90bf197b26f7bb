"""Names shared by every job: keys, variables, levels and variable groups."""

# Model levels kept in profiles: 64 (top, near 15 km) down to 137 (lowest, near 10 m).
FIRST_LEVEL = 64
LAST_LEVEL = 137
N_LEVELS = LAST_LEVEL - FIRST_LEVEL + 1

# Model-level variables, in feature order.
LEVEL_VARS = ["ciwc", "clwc", "crwc", "cswc", "q", "t", "u", "v", "w"]

# Surface fields of the cell-hour table.
SURFACE_VARS = ["t2m", "cbh", "cswc2040", "cth", "cape", "cp", "wvc1020", "ishf", "mcc", "tcslw"]

# Scalar features appended after the profiles, in feature order.
SETTING_VARS = ["longitude", "latitude", "hour", "dayofyear", "topography"]

# Variable groups used to summarise attributions.
GROUPS = {
    "cloud": ["ciwc", "clwc", "crwc", "cswc"],
    "mass": ["q", "t"],
    "wind": ["u", "v", "w"],
}
TIME_VARS = ["hour", "dayofyear"]

CELL = ["longitude", "latitude"]
POINT = ["ts", "longitude", "latitude"]
KEY = ["longitude", "latitude", "year", "month", "day", "hour"]
BASELINE_KEY = ["longitude", "latitude", "month", "day", "hour"]

# Outcome classes of a thresholded score and their codes.
OUTCOME_CODES = {"TP_LC": 0, "TP_VC": 1, "FN": 2, "FP": 3, "TN": 4, "ERROR": -1}

# Region codes of the domain and their display labels.

EPOCH = "2010-01-01"
N_FEATURES = len(LEVEL_VARS) * N_LEVELS + len(SETTING_VARS)
