"""Column groups, table schemas and header labels for legacy files.

Readings come from two generations of the telemetry service: the *current* one delivers JSON, the
*legacy* one CSV. Inside the library both use the current generation's column names.
"""

MASS_COLUMNS = ("mcpm1x0", "mcpm2x5", "mcpm4x0", "mcpm10")
COUNT_COLUMNS = ("ncpm0x5", "ncpm1x0", "ncpm2x5", "ncpm4x0", "ncpm10")
SIZE_COLUMNS = ("tpsize",)
CLIMATE_COLUMNS = ("temperature", "rh")
AQI_COLUMNS = ("mcpm2x5_aqi", "mcpm10_aqi")
GAS_COLUMNS = (
    "co2_ppm",
    "co_ppm",
    "baro_inhg",
    "o3_ppb",
    "no2_ppb",
    "so2_ppb",
    "ch2o_ppb",
    "voc_mgm3",
)

PARTICLE_COLUMNS = MASS_COLUMNS + COUNT_COLUMNS + SIZE_COLUMNS
CORE_MEASURES = PARTICLE_COLUMNS + CLIMATE_COLUMNS
MEASURES = CORE_MEASURES + AQI_COLUMNS + GAS_COLUMNS

# The source file and row index identify a row and define the ordering used to pick the "first" one.
ROW_ID_COLUMNS = ("source_file", "row_idx")
ARRIVAL_ORDER = ("fetched_at", *ROW_ID_COLUMNS)
READING_KEY = ("serial", "timestamp")
FILE_KEY = ("serial", "source_file")
POSITION_COLUMNS = ("latitude", "longitude")
FLAG_COLUMNS = ("is_indoor", "is_public")

# Attributes copied from a sensor's first row to all of its hourly rows.
ATTRIBUTE_COLUMNS = (
    "cloud_account_id",
    "cloud_device_id",
    "is_indoor",
    "is_public",
    "latitude",
    "longitude",
)
LEGACY_ATTRIBUTE_COLUMNS = ("site_name", "longitude", "latitude", "is_indoor")

# Averaged columns in output order, mapped to the number of decimal places in their hourly means.
HOURLY_DECIMALS = dict.fromkeys(sorted(CORE_MEASURES + AQI_COLUMNS), 2)
LEGACY_HOURLY_DECIMALS = {
    name: 2 if name in MASS_COLUMNS + SIZE_COLUMNS else 1 for name in CORE_MEASURES
}

# Field lists that a download can request from the service; "location" covers both coordinates.
ALL_FIELDS = (
    "model",
    "serial",
    "location",
    "is_public",
    "is_indoor",
    *PARTICLE_COLUMNS,
    *AQI_COLUMNS,
    *GAS_COLUMNS,
    *CLIMATE_COLUMNS,
)
SMALL_FIELDS = (
    "location",
    "is_indoor",
    "mcpm1x0",
    "ncpm1x0",
    "tpsize",
    "temperature",
    "rh",
)

TELEMETRY_COLUMNS = (*READING_KEY, *ATTRIBUTE_COLUMNS, "model", *MEASURES)

REGISTRY_TYPES = {
    "cloud_account_id": "string",
    "cloud_device_id": "string",
    "serial_number": "bigint",
    "city": "string",
    "country": "string",
    "friendly_name": "string",
    "short_name": "string",
    "dev_email": "string",
    "is_indoor": "boolean",
}

# Keys of the seven metadata lines at the start of a legacy file.
LEGACY_PREAMBLE = (
    "device_id",
    "model",
    "serial",
    "friendlyName",
    "is_indoor",
    "latitude",
    "longitude",
)
LEGACY_MODEL_PREFIX = "8143"

# Column -> (name, unit) in legacy files and in the tables written from them, in table order.
LEGACY_HEADERS = {
    "serial": ("Serial Number", ""),
    "country": ("Country", ""),
    "site_name": ("Site Name", ""),
    "timestamp": ("Timestamp", "UTC"),
    "longitude": ("Longitude", ""),
    "latitude": ("Latitude", ""),
    "is_indoor": ("is_indoors", ""),
    "mcpm1x0": ("PM1.0", "ug/m3"),
    "mcpm2x5": ("PM2.5", "ug/m3"),
    "mcpm4x0": ("PM4.0", "ug/m3"),
    "mcpm10": ("PM10", "ug/m3"),
    "ncpm0x5": ("PM0.5 NC", "#/cm3"),
    "ncpm1x0": ("PM1.0 NC", "#/cm3"),
    "ncpm2x5": ("PM2.5 NC", "#/cm3"),
    "ncpm4x0": ("PM4.0 NC", "#/cm3"),
    "ncpm10": ("PM10 NC", "#/cm3"),
    "tpsize": ("Typical Particle Size", "um"),
    "temperature": ("Temperature", "Celsius"),
    "rh": ("Relative Humidity", "%"),
    "device_status": ("Device Status", ""),
    "cadence_min": ("Time Delta", ""),
    "entry_count": ("Entry Count", ""),
    "pm25_factor": ("Applied PM2.5 Custom Calibration Factor", ""),
    "pm10_factor": ("Applied PM10 Custom Calibration Factor", ""),
    "pm25_calibrated": ("PM2.5 Calibrated", "ug/m3"),
    "slope": ("Slope", ""),
    "intercept": ("Intercept", ""),
    "source_file": ("Source File", ""),
    "row_idx": ("Source Row", ""),
}

# Expected columns of the data table in a legacy file.
LEGACY_TABLE_COLUMNS = ("timestamp", *CORE_MEASURES, "device_status")


def clean_unit(unit: str | None) -> str:
    """Return the unit, or an empty string if it is missing or an ``Unnamed...`` placeholder."""
    return "" if not unit or unit.startswith("Unnamed") else unit


def format_header_label(name: str, unit: str | None) -> str:
    """Format a header as ``name (unit)``, or just ``name`` if there is no unit."""
    return f"{name} ({unit})" if clean_unit(unit) else name


LEGACY_LABELS = {
    column: format_header_label(*header) for column, header in LEGACY_HEADERS.items()
}
