"""Generate a small dataset of worst-case inputs that the pipeline must still accept.

All data is synthetic, including the deliberately corrupted values. It is also skewed: one patient, one
encounter id and one group of duplicates each account for a large share of the rows.
"""

import csv
import io
import random
from datetime import timedelta

from tests.support import january_timestamp, make_extract_lines, write_tables
from wardline import schema
from wardline.sources.tables import LOOKUP_TABLES

VALID_VALUES = {
    "race": ["Caucasian", "AfricanAmerican", "Asian"],
    "gender": ["Male", "Female", "Female", "Unknown/Invalid"],
    "age": ["[50-60)", "[60-70)", "[60-70)", "[100-110)"],
    "medical_specialty": [
        "Surgery",
        'said "urgent", twice',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "x" * 5_000,
    ],
    "readmitted": ["NO", "NO", "<30", ">30"],
    **dict.fromkeys(schema.LOOKUP_ID_COLUMNS, ["1", "1", "1", "2", "3", "4"]),
    **dict.fromkeys(schema.COUNT_COLUMNS, ["0", "1", "2", "3", "5", "8", "14"]),
    **dict.fromkeys(
        schema.DIAGNOSIS_COLUMNS,
        ["250", "250.4", "390", "428", "459", "486", "520", "V57", "E885"],
    ),
    **dict.fromkeys(schema.LAB_COLUMNS, ["None", "Norm", ">8"]),
    **dict.fromkeys(schema.DRUG_COLUMNS, ["No"] * 40 + ["Steady", "Up", "Down"]),
    **dict.fromkeys(
        ["insulin", "metformin", "glyburide_metformin"],
        ["No", "No", "Steady", "Up", "Down"],
    ),
}
INVALID_VALUES = {
    "age": [
        "[70-60)",
        "[60-70]",
        "[-5-10)",
        "[ 5 - +9 )",
        "[120-130)",
        "[1-" + "9" * 19 + ")",
        "67",
        "old",
    ],
    "readmitted": ["no", "nO", "< 30", "maybe"],
    **dict.fromkeys(schema.LOOKUP_ID_COLUMNS, ["01", "1.0", "99"]),
    **dict.fromkeys(
        schema.COUNT_COLUMNS,
        [
            "3.0",
            "+3.",
            ".5",
            "1e1",
            "-1",
            "15",
            "14.5",
            "3d",
            "3,0",
            "inf",
            "9" * 20,
            "900",
        ],
    ),
    **dict.fromkeys(
        schema.DIAGNOSIS_COLUMNS,
        [
            "459.9",
            "459.0",
            "519.1",
            "2501",
            "0431",
            "428x",
            "v57",
            "gef\xe4\xdf",
            "9" * 30,
        ],
    ),
}
GENERIC_EDGE_VALUES = [
    None,
    "",
    "?",
    "NULL",
    "n/a",
    "#N/A N/A",
    " ? ",
    " ",
    "none",
    "\U0001fa7a",
    "\uff5e",
]
PADDING = [" ", "\t", "\xa0", "\u3000", "\n"]

MAPPING_FILES = {
    3: "admission_type_id,description\n1,First\n2,Second\n,\nward_id,description\n1,East\n",
    4: "",
    7: "\ufeffadmission_type_id,description\r1,First\r1,Again\r\r \xa0\r , \rward_id,description\r",
    20: (
        '\r\n,\r\nadmission_type_id,description\r\n1,"First, ""really"""\r\n2,?\r\n,No id\r\n3\r\n,\r\n\r\n'
        "renamed,description\r\n1, Home ,ignored\r\n2,NULL\r\n2,Twice\r\n,,\r\n,\r\n"
        "admission_source_id,description\r\n1,Referral\r\n?,Unknown"
    ),
}
DIAGNOSIS_RANGES = [
    ("N", 390, 459, "heart", "any"),
    ("N", 425, 431, "heart", "muscle"),
    ("N", 428, 434, "heart", "tied"),
    ("N", 250, 250, "glands", "diabetes"),
    ("V", 50, 59, "care", "any"),
    ("N", 530, 500, "none", "reversed"),
    ("E", -(2**31), 2**31 - 1, "causes", "any"),
]


def write_edge_case_tables(data_dir):
    rng = random.Random(11)
    encounters = [_generate_record(rng) for _ in range(700)]
    chained_encounters = [
        _generate_record(rng)
        | {
            "encounter_id": f"link-{i // 2}",
            "patient_nbr": str(5_000 + (i + 1) // 2 * 37 % 101),
        }
        for i in range(80)
    ]
    entries = [
        ("1", "One"),
        ("2", " Two "),
        ("2", "Two again"),
        ("3", "NULL"),
        ("", "No id"),
        ("?", "?"),
        ("7", "One"),
    ]
    return write_tables(
        data_dir,
        encounters=encounters + chained_encounters + encounters[:1] * 150,
        encounter_updates=generate_edge_case_messages(rng),
        extract_lines=make_extract_lines(generate_edge_case_files(rng)),
        mapping_files=[
            {
                "release_id": release_id,
                "released_at": january_timestamp(1),
                "file_text": text,
            }
            for release_id, text in MAPPING_FILES.items()
        ],
        diagnosis_ranges=[
            dict(
                zip(
                    (
                        "range_id",
                        "code_kind",
                        "low_code",
                        "high_code",
                        "chapter",
                        "category",
                    ),
                    (i, *values),
                )
            )
            for i, values in enumerate(DIAGNOSIS_RANGES)
        ],
        **{
            table: [
                {id_column: lookup_id, "description": text}
                for lookup_id, text in entries
            ]
            for id_column, table in LOOKUP_TABLES.items()
        },
    )


def generate_edge_case_messages(rng):
    """Generate an out-of-order update feed with timestamp ties, replays, no-op updates and a week-long gap."""
    messages, latest_records = [], {}
    for update_id in rng.sample(range(10_000), 400):
        record = _generate_record(rng)
        if rng.random() < 0.4:
            record = latest_records.get(record["encounter_id"], record)
        latest_records[record["encounter_id"]] = record
        received_at = january_timestamp(
            rng.choice([5, 6, 7, 12, 20, 26, 27]), rng.choice([0, 11, 23])
        )
        delay = timedelta(
            days=rng.choice([-1, 0, 1, 1, 20]), microseconds=rng.choice([0, 0, 1])
        )
        updated_at = None if rng.random() < 0.15 else received_at - delay
        messages.append(
            {
                "update_id": update_id,
                "received_at": received_at,
                "updated_at": updated_at,
            }
            | record
        )
    messages += rng.choices(messages, k=40) + messages[:1] * 100
    rng.shuffle(messages)
    return messages


def generate_edge_case_files(rng):
    """Return a mapping from file id to a list of CSV lines."""
    header = [
        name.replace("_metformin", "-metformin").replace("a1c", "A1C")
        for name in schema.ENCOUNTER_COLUMNS
    ]
    drifted_header = [
        "Ward Name",
        *reversed(header),
        "ward-name",
        "Race",
        "Bed/Room",
        "",
    ]
    return {
        1: [
            "",
            " \t",
            "\ufeff" + _format_csv_line(header),
            *_generate_data_lines(rng, header, 3),
        ],
        2: ["", "  "],
        3: [_format_csv_line(header)],
        5: [
            _format_csv_line(drifted_header),
            *_generate_data_lines(rng, drifted_header, 40),
        ],
        8: [
            "\ufeff" + _format_csv_line(header, csv.QUOTE_ALL),
            *_generate_data_lines(rng, header, 40, csv.QUOTE_ALL),
        ],
        9: [
            _format_csv_line(header[2:20]),
            *_generate_data_lines(rng, header[2:20], 20),
            'a"b,c""d,"e"',
        ],
        10: [
            _format_csv_line(header),
            *_generate_data_lines(rng, header, 200),
            _format_csv_line(header),
            ",",
            "\xa0",
        ],
    }


def _generate_record(rng):
    ids = {
        "encounter_id": "77" if rng.random() < 0.25 else str(rng.randrange(1, 1_500)),
        "patient_nbr": "999" if rng.random() < 0.35 else str(rng.randrange(1, 200)),
    }

    def generate_value(name):
        valid_value = ids.get(name) or rng.choice(VALID_VALUES.get(name, ["Yes", "No"]))
        draw = rng.random()
        if draw < 0.05:
            return rng.choice(GENERIC_EDGE_VALUES)
        if draw < 0.08:
            return rng.choice(PADDING) + valid_value + rng.choice(PADDING)
        return (
            rng.choice(INVALID_VALUES.get(name, [valid_value.lower()]))
            if draw < 0.2
            else valid_value
        )

    return {name: generate_value(name) for name in schema.ENCOUNTER_COLUMNS}


def _generate_data_lines(rng, header, n_lines, quoting=csv.QUOTE_MINIMAL):
    lines = []
    for _ in range(n_lines):
        record = _generate_record(rng)
        fields = [
            (record.get(name.lower().replace("-", "_"), "extra") or "").replace(
                "\n", " "
            )
            for name in header
        ]
        fields = rng.choices([fields, fields[:9], [*fields, ""], []], [12, 1, 1, 1])[0]
        lines += [_format_csv_line(fields, quoting)] * rng.choice([1, 1, 1, 2])
    return lines


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
