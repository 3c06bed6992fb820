"""Generate small synthetic test tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, shared boundaries and duplicates are frequent. Feed
file contents are deliberately corrupted.
"""

import json
from datetime import date, datetime
from random import Random

from tests.building import INFINITY, NAN, at, day
from waferline.fab import GAS_FLOW, PRESSURE, RF_POWER
from waferline.schemas import PROCESS_STEP, WAFER_FEED

# The last two IDs sort differently by code point than by UTF-16 code unit.
WAFERS = [f"W{i}" for i in range(30)] + ["", "w1", " W1", "WＡ", "W\U0001d400"]
TOOLS = ["T1", "T1", "T2", "T2", "T3", "T4", "T5", "t1", ""]
STEPS = [
    (1, "Coat"),
    (2, "Expose"),
    (3, "Etch"),
    (3, "Etch"),
    (3, "etch"),
    (9, "Strip"),
]
FAILURE_REASONS = ["None"] * 6 + [
    "Etch_Anomaly",
    "Coat_Anomaly",
    "none",
    "None ",
    "",
    ' a, "b" \\ 裂 ',
]
YIELDS = [
    0.0,
    55.5,
    80.0,
    88.25,
    90.0,
    90.0,
    91.5,
    92.0,
    93.0,
    100.0,
    -3.0,
    120.0,
    NAN,
    INFINITY,
]
SENSOR_VALUES = {
    PRESSURE: [49.0, 49.5, 50.0, 50.25, 51.0, 51.5, 60.0, 75.0],
    RF_POWER: [600.0, 900.0, 989.5, 990.0, 1000.0, 1004.0, 1010.0],
    GAS_FLOW: [97.5, 99.0, 100.0, 100.0, 103.0],
}
EDGE_CASE_SENSORS = [
    "pressure_torr",
    "RF_Power_W ",
    "Pad.`Wear`_µm",
    "PAD.`WEAR`_ΜM",
    "\ta\r",
    "\n",
    "",
]
EDGE_CASE_VALUES = [NAN, INFINITY, -INFINITY, -1.0]
START_OFFSETS_SEC = [
    0,
    0,
    585,
    600,
    1800,
    3585,
    79_140,
    79_200,
    90_000,
    260_000,
    700_000,
]


class RandomDataGenerator(Random):
    def maybe(self, value, null_probability: float = 0.04):
        return None if self.random() < null_probability else value

    def blot(self, *values) -> tuple:
        return tuple(self.maybe(value) for value in values)

    def run_date(self) -> date:
        return day(self.choice([0, 0, 0, 0, 1, 1, 2, 4, 5, 6, 7, 8, 12]))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        duplicates = self.choices(rows, k=len(rows) // 10)
        redelivered = [
            (*row[:-1], self.run_date())
            for row in self.choices(rows, k=len(rows) // 10)
        ]
        return self.sample(
            rows + duplicates + redelivered,
            len(rows) + len(duplicates) + len(redelivered),
        )


def build(seed: int) -> dict[str, list[tuple]]:
    rng = RandomDataGenerator(seed)
    logs, readings = _generate_logs_and_readings(rng)
    return {
        "wafer_logs": rng.with_repeats(logs),
        "sensor_readings": rng.with_repeats(readings),
        "yield_results": rng.with_repeats(
            [_generate_yield_result(rng) for _ in range(90)]
        ),
        "dim_equipment": [
            ("T1", "Etcher", 'Mk "1", twin', date(2020, 1, 1)),
            ("T2", "Etcher", None, None),
            ("T3", "etcher", "Ω", date(2021, 2, 3)),
            ("T4", None, "M", date(2022, 3, 4)),
            ("T9", "Furnace", "M", None),
        ],
        "dim_process_steps": [(3, "Etch", 100), (1, "Coat", None), (2, None, 50)],
        "equipment_updates": [
            _generate_equipment_update(rng, update_id) for update_id in range(25)
        ],
        "pilot_steps": [
            _generate_pilot_step(rng, record_id)
            for record_id in rng.sample(range(400_000), 80)
        ],
        "pilot_samples": [_generate_pilot_sample(rng) for _ in range(200)],
        "feed_files": _generate_deliveries(rng),
    }


def _generate_logs_and_readings(
    rng: RandomDataGenerator,
) -> tuple[list[tuple], list[tuple]]:
    logs, readings = [], []
    for wafer in WAFERS + ["W0"] * 15 + rng.choices(WAFERS, k=20):
        current_sec = start_sec = rng.choice(START_OFFSETS_SEC)
        run_date = rng.run_date()
        flow = []
        tool = rng.choice(TOOLS)
        for step in rng.choice([STEPS[:3], rng.choices(STEPS, k=rng.randrange(6))]):
            tool = rng.choice([tool, *TOOLS])
            duration = rng.choice([0, 15, 45, 55, 90, 110, 120.5, 600, 4000, -30])
            reported_duration = int(duration) + rng.choice([0, 0, 0, 1])
            flow.append(
                rng.maybe(
                    rng.blot(
                        *step,
                        tool,
                        at(current_sec),
                        at(current_sec + duration),
                        reported_duration,
                    )
                )
            )
            readings += _generate_sensor_trace(
                rng, wafer, tool, current_sec, duration, run_date
            )
            current_sec += duration + rng.choice([0, 0, 15, 120, -15])
        logs.append(
            (
                *rng.blot(
                    wafer, rng.choice("AB"), at(start_sec), at(current_sec), flow
                ),
                run_date,
            )
        )
    return logs, readings + _generate_sensor_trace(rng, "unlogged", "T1", 0, 60, day())


def _generate_sensor_trace(
    rng: RandomDataGenerator,
    wafer: str,
    tool: str,
    start_sec: float,
    duration: float,
    run_date: date,
) -> list[tuple]:
    offsets = [
        0,
        duration,
        duration / 2,
        duration / 10,
        15,
        15.000001,
        30,
        60,
        120,
        121,
        3600,
        -1e-6,
    ]
    is_stuck, rows = rng.random() < 0.1, []
    for offset in rng.choices(offsets, k=rng.choice([0, 1, 6, 12])):
        for sensor, values in SENSOR_VALUES.items():
            value = values[2] if is_stuck else rng.choice(values * 8 + EDGE_CASE_VALUES)
            name = sensor if rng.random() > 0.05 else rng.choice(EDGE_CASE_SENSORS)
            arrival_date = run_date if rng.random() > 0.1 else rng.run_date()
            rows.append(
                (
                    *rng.blot(at(start_sec + offset), tool, wafer, name, value),
                    arrival_date,
                )
            )
    return rows


def _generate_yield_result(rng: RandomDataGenerator) -> tuple:
    fields = (
        rng.choice(WAFERS),
        rng.choice("AABC"),
        rng.choice(YIELDS),
        rng.choice(FAILURE_REASONS),
    )
    return *rng.blot(*fields), rng.run_date()


def _generate_equipment_update(rng: RandomDataGenerator, update_id: int) -> tuple:
    model = rng.choice(["M", "M", "N", None])
    tool_type = rng.choice(["Etcher", "Etcher", None])
    return (
        update_id,
        at(rng.choice(START_OFFSETS_SEC)),
        model,
        tool_type,
        rng.choice(["T1", "T2", "T4", "T5"]),
    )


def _generate_pilot_step(rng: RandomDataGenerator, record_id: int) -> tuple:
    step_id, name = rng.choice(STEPS)
    wafer_start = rng.maybe(at(rng.choice([0, -30.25, 900])), 0.6)
    nullable_fields = rng.blot(
        name,
        rng.choice(TOOLS),
        rng.choice([0, 60, 3600, -20, None]),
        rng.choice(YIELDS),
        rng.choice([0.0, 2.5, 70.0, -1.0, NAN, INFINITY]),
        rng.choice([True, False, False, None]),
    )
    batch_no = rng.randrange(4)
    slot_no = rng.choice([0, 1, 1, 1, 24])
    return record_id, batch_no, slot_no, wafer_start, step_id, *nullable_fields


def _generate_pilot_sample(rng: RandomDataGenerator) -> tuple:
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00.5",
        "2025-03-09T02:30:00.1234567",
        "",
    ]
    timestamps += [
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T24:00:00",
        "2025-03-09",
    ]
    timestamps += [
        "2025-03-09T02:30:60",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00\n",
    ]
    dates = [
        "2025-03-09",
        "2024-02-29",
        "2025-02-29",
        "2025-3-9",
        "20250309",
        " 2025-03-09",
        "",
    ]
    values = [
        rng.choice(values + EDGE_CASE_VALUES) for values in SENSOR_VALUES.values()
    ]
    nullable_fields = rng.blot(
        rng.choice(TOOLS), rng.choice(timestamps), rng.choice(dates), *values
    )
    return rng.randrange(4), rng.choice([0, 1, 24]), *nullable_fields


_CSV_FILES = {
    "sensor_readings_{}.csv": (
        ["timestamp,equipment_id,wafer_id,sensor_name,sensor_value"],
        [
            "2025-03-09T02:00:00,T1,W1,Pressure_Torr,50",
            '"2025-03-09T02:00:30.5","T1","W1","Pressure_Torr","+5.2E1"',
            '2025-03-09T02:01:00, t1 ,"W ""1"", a",Pad_Wear_µm,-1e-3',
            ',,"",,',
            "",
        ],
        [
            "2025-02-30T02:00:00,T1,W1,x,1",
            ",T1,W1,x,NaN",
            ",T1,W1,x, 1",
            ",T1,W1,x,1,",
            " ",
        ],
    ),
    "yield_results_{}.csv": (
        ["wafer_id,batch_id,final_yield_percentage,failure_reason_code"] * 4
        + [
            'BATCH_ID,"Wafer_Id",FINAL_YIELD_PERCENTAGE,wafer_id',
            "wafer_id,x,y,z",
            "a,b,c,d",
        ],
        ["W1,B1,91.5,None", 'W2,,80," a, ""b"" 裂"', "W3,B1,,", ""],
        ["W1,B1,ERR,None", 'W1,B1,"4,75",None', "W1,B"],
    ),
    "dim_equipment.csv": (
        ["equipment_id,tool_type,model_name,install_date"],
        ['T1,Etcher,"12"" kit, twin",2020-01-01', "T2,,,", ""],
        ["T3,Etcher,M,2021-02-29", "T3,Etc"],
    ),
    "dim_process_steps.csv": (
        ["process_step_id,step_name,target_duration_sec"],
        ["1,Coat,100", '"3", Etch ,', "5000000000,,-1"],
        ["2,Expose,1.5", "2,Expose,5000000000", "x,Expose,1"],
    ),
}


def _generate_csv_text(
    rng: RandomDataGenerator,
    headers: list[str],
    valid_lines: list[str],
    malformed_lines: list[str],
) -> str:
    lines = [rng.choice(headers), *rng.choices(valid_lines, k=rng.choice([0, 4, 4, 8]))]
    if rng.random() < 0.2:
        lines.append(rng.choice(malformed_lines))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice([line_ending, ""])


def _generate_json_text(rng: RandomDataGenerator) -> str:
    def make_record(field_names: list[str], *values) -> dict:
        return {
            name: value
            for name, value in zip(field_names, values, strict=True)
            if rng.maybe(1)
        }

    def generate_step() -> dict | None:
        duration = rng.choice([60] * 60 + ["long", 1.5])
        end_time = rng.choice([at(60.25)] * 60 + ["still running", ""])
        return rng.maybe(
            make_record(PROCESS_STEP.names, 3, "Etch", "T1", at(0), end_time, duration)
        )

    def generate_flow() -> list | None:
        return rng.maybe([generate_step() for _ in range(rng.randrange(3))])

    field_names = [*WAFER_FEED.names, "carrier"]
    count = rng.randrange(4)
    logs = [
        make_record(field_names, "W1", "B1", at(0), at(90), generate_flow(), {})
        for _ in range(count)
    ]
    json_array = json.dumps(logs, indent=2, default=datetime.isoformat)
    json_lines = "\r\n\n".join(
        json.dumps(log, default=datetime.isoformat) for log in logs
    )
    text = rng.choice([json_array, json_lines])
    return rng.choice([text] * 12 + [text[:-3], text + " junk", text + "}"])


def _generate_deliveries(rng: RandomDataGenerator) -> list[tuple]:
    rows = []
    for site in ["S1", "S2", "a/../b ü", ""]:
        for offset in [0, 1, 2, 5]:
            for name in [
                *_CSV_FILES,
                "wafer_logs_{}.json",
                "handover.txt",
                "critical_dim_{}.txt",
            ]:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                    text = (
                        _generate_csv_text(rng, *_CSV_FILES[name])
                        if "csv" in name
                        else _generate_json_text(rng)
                    )
                    file_date = day(rng.choice([offset] * 30 + [offset + 1]))
                    arrival_time = at(
                        offset * 86400
                        + 79_200
                        + rng.choice([60, 60, 1800, 1800.000001])
                    )
                    file_name = name.format(f"{file_date:%Y%m%d}")
                    rows.append(
                        (
                            site,
                            day(offset),
                            file_name,
                            arrival_time,
                            rng.maybe(text) or "",
                        )
                    )
    return [(i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]
