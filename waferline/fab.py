"""Fab domain constants: sensor names, normal operating ranges and yield result labels."""

PRESSURE = "Pressure_Torr"
RF_POWER = "RF_Power_W"
GAS_FLOW = "Gas_Flow_sccm"
MAIN_SENSORS = (PRESSURE, RF_POWER, GAS_FLOW)

# Normal operating range (min, max) of each main sensor.
NORMAL_BANDS = {
    PRESSURE: (49.0, 51.0),
    RF_POWER: (990.0, 1010.0),
    GAS_FLOW: (97.5, 102.5),
}
NOMINAL = {sensor: (low + high) / 2 for sensor, (low, high) in NORMAL_BANDS.items()}
TOLERANCE = {sensor: (high - low) / 2 for sensor, (low, high) in NORMAL_BANDS.items()}

# In a faulty step, pressure is above its normal range while RF power is below its normal range.
PRESSURE_SPIKE_THRESHOLD = NORMAL_BANDS[PRESSURE][1]
POWER_DROP_THRESHOLD = NORMAL_BANDS[RF_POWER][0]

# Column names of the main sensors in wide-format tables.
SENSOR_COLUMNS = {PRESSURE: "pressure", RF_POWER: "rf_power", GAS_FLOW: "gas_flow"}

# The failure reason is the string "None" (not null) if a wafer passed, else "<step>_Anomaly".
NO_FAILURE = "None"
ANOMALY_SUFFIX = "_Anomaly"

ETCH_STEP = "Etch"
ETCH_TOOL_TYPE = "Etcher"
ETCH_FAILURE = ETCH_STEP + ANOMALY_SUFFIX
