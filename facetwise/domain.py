"""Domain constants for stones: column names, measure ranges and grade scales."""

# Plausible (min, max) range of each measure, inclusive.
MEASURE_RANGES = {
    "carat": (0.2, 5.01),
    "depth_pct": (43.0, 79.0),
    "table_pct": (43.0, 95.0),
    "x": (0.0, 10.74),
    "y": (0.0, 58.9),
    "z": (0.0, 31.8),
}

# Labels for each grade, ordered from worst to best. A label's rank is its index.
GRADE_SCALES = {
    "cut": ("Fair", "Good", "Very Good", "Premium", "Ideal"),
    "color": ("J", "I", "H", "G", "F", "E", "D"),
    "clarity": ("I1", "SI2", "SI1", "VS2", "VS1", "VVS2", "VVS1", "IF"),
}

MEASURES = tuple(MEASURE_RANGES)
GRADES = tuple(GRADE_SCALES)
DIMENSION_COLUMNS = ("x", "y", "z")

# The nine fields that describe a stone; STONE_COLUMNS adds the price.
FIELDS = ("carat", "cut", "color", "clarity", "depth_pct", "table_pct", "x", "y", "z")
STONE_COLUMNS = (*FIELDS, "price")
NUMERIC_COLUMNS = (*MEASURES, "price")

# Column order of the raw catalog and the feature table.
CATALOG_COLUMNS = (
    "carat",
    "cut",
    "color",
    "clarity",
    "depth_pct",
    "table_pct",
    "price",
    "x",
    "y",
    "z",
)
FEATURE_COLUMNS = (*FIELDS, "volume", "price")

# Model input features. Volume replaces the x, y and z dimensions.
NUMERIC_INPUTS = ("carat", "depth_pct", "table_pct", "volume")
INPUTS = (*NUMERIC_INPUTS, *GRADES)

# Maximum difference, in percentage points, between recorded depth and depth derived from x, y and z.
# Cleaning is stricter than validation so that float rounding cannot invalidate a cleaned row.
CLEANING_DEPTH_TOLERANCE = 1.0
VALIDATION_DEPTH_TOLERANCE = 2.0

# Prices of stones below this weight come with a warning.
SMALL_STONE_CARAT = 1.0

# Half-width of a price band, in percent, used when the model's test error is unknown.
DEFAULT_ERROR_PCT = 7.4

TRAIN = "train"
TEST = "test"

SEED = 42

# Name of the price model in the run log.
MODEL_NAME = "hist_boosting-v1"
