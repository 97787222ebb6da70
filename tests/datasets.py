"""Small test datasets. All names, addresses and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from keyloom.plans.auditing import ORDER_MODEL
from keyloom.sales import model

START = datetime(2025, 1, 1)

_SALE = {
    "transaction_id": 1,
    "product_id": 67,
    "customer_id": 1,
    "transaction_date": date(2024, 2, 29),
    "online_order": True,
    "order_status": "Settled",
    "brand": "Velo",
    "product_line": "City",
    "product_class": "entry",
    "product_size": "M",
    "list_price": Decimal("100.00"),
    "standard_cost": Decimal("60.00"),
}
_DEFAULT_CUSTOMER = {
    "customer_id": 1,
    "first_name": "Anna",
    "last_name": "Berg",
    "gender": "U",
    "dob": date(1980, 5, 17),
    "job_title": "Baker",
    "job_industry_category": "Food",
    "wealth_segment": "Everyday",
    "deceased_indicator": "N",
    "owns_car": "Yes",
    "address": "1 Mill Lane",
    "postcode": "0042",
    "state": "North",
    "country": "Arden",
    "property_valuation": 5,
}

# Non-null edge-case values for each column of the dirty tables.
_EDGE_CASE_VALUES = {
    "product_id": [0, 1, 2, -2147483649, 2147483647],
    "transaction_date": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 3, 1),
        date(9999, 12, 31),
    ],
    "online_order": [False],
    "order_status": ["", "Cancelled", "x" * 16, "x" * 16 + " ", "🚲" * 16],
    "brand": [
        "",
        " ",
        "velo",
        "Velo ",
        "Vélo",
        "Vélo",
        "￮",
        "🚲",
        'Say "hi", Ltd',
        "b" * 129,
    ],
    "product_line": ["", "Trail", " N/A "],
    "product_class": ["", "elite"],
    "product_size": ["", "L", "s" * 17],
    "list_price": [
        Decimal(text)
        for text in ("0.00", "-5.25", "9.99", "250.00", "99999999999999.99")
    ],
    "standard_cost": [Decimal(text) for text in ("0.00", "-0.01", "75.50")],
    "first_name": [
        "",
        "  ",
        " ANNA ",
        "Ana",
        "Änna",
        "Hanna",
        "Boris",
        "Борис",
        "Bo🚲ris",
        "f" * 65,
    ],
    "last_name": ["", "berg", "Borg", "Bergh", "Lind", "Lindqvist", "\tBerg"],
    "gender": ["", "Female", "Male"],
    "dob": [date(1, 1, 1), date(1900, 1, 1), date(1980, 5, 18), date(2061, 4, 9)],
    "job_title": ["", "Senior Baker", "Nurse, part-time"],
    "job_industry_category": ["", "n/a", " N/A", "Care"],
    "wealth_segment": ["Premium"],
    "deceased_indicator": ["", "Y", "y", "Never"],
    "owns_car": ["", "No", "Yes ", "YES"],
    "address": [
        *[
            "",
            " , ",
            "UNKNOWN",
            "Mill Lane",
            "7",
            "1234567 Mill Lane",
            "007 mill lane",
            "12ab Mill Lane",
        ],
        *[
            "  12b   Mill  Lane ,  Flat 3, rear ",
            "40 Mil Lane,",
            "9 Mlil Lane",
            "3 Quay Röad",
            "5 " + "a" * 600,
        ],
    ],
    "postcode": ["", "42", "ck 06é", "UNKNOWN"],
    "state": ["", "South", "UNKNOWN"],
    "country": ["Brill", "UNKNOWN"],
    "property_valuation": [-1, 12, 2147483647],
}
# Malformed and boundary values, each substituted for one field of a CSV export line.
_MALFORMED_FIELDS = [
    *[
        "",
        '""',
        " ",
        '"',
        'a"b',
        '"a"b',
        '"a""b"',
        '"a,b"',
        "a,b",
        '"7"',
        "+7",
        " 7",
        "7 ",
        "-0",
        "007",
        "1e3",
        "٧",
    ],
    *[
        "1.",
        ".5",
        "1.005",
        "-1.005",
        "1.00499999999999999999999999999999999999999999",
        "$5",
        "99999999999999.995",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 45 + "1",
    ],
    *[
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "2024-1-5",
        "2024-01-05 ",
        "12024-01-05",
    ],
    *[
        "TRUE",
        "False",
        "t",
        "yes",
        "1",
        "7\r",
        "7 ",
        "🚲" * 4,
        "🚲" * 17,
        "z" * 5000,
        '"' + '""' * 3000 + '"',
    ],
]


def sale(transaction_id=1, **values):
    return {**_SALE, "transaction_id": transaction_id, **values}


def card(customer_id=1, **values):
    return {**_DEFAULT_CUSTOMER, "customer_id": customer_id, **values}


def make_feed_message(feed_id, record, changed=0, received=None):
    """Build a feed row with times given in hours after ``START``. By default, messages arrive in ID order."""
    hour_offsets = {
        "changed_at": changed,
        "received_at": feed_id if received is None else received,
    }
    return {
        "feed_id": feed_id,
        **{
            name: START + timedelta(hours=hours) for name, hours in hour_offsets.items()
        },
        **record,
    }


def make_correction(correction_id, old, new, hours=0):
    metadata = {
        "correction_id": correction_id,
        "corrected_at": START + timedelta(hours=hours),
    }
    return {
        **metadata,
        **{f"old_{column}": value for column, value in old.items()},
        **new,
    }


def format_export_fields(record):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if value == "" or set(text) & set(',"')
            else text
        )

    return [format_field(value) for value in record.values()]


def format_export_line(record):
    return ",".join(format_export_fields(record))


def write_tables(data_dir, **tables):
    """Write each input table as multiple Parquet files. Omitted tables are written empty."""
    specs = [
        *model.STAGED,
        model.SALES_FEED,
        model.CUSTOMERS_FEED,
        model.DIRECTORY,
        model.PAIR_LABELS,
    ]
    specs += [
        model.SALE_DELETIONS,
        model.CUSTOMER_DELETIONS,
        model.SALE_CORRECTIONS,
        model.CUSTOMER_CORRECTIONS,
    ]
    schemas = {
        spec.name: to_arrow_schema(spec.schema)
        for spec in [*specs, *[e.packed for e in model.EXPORTS]]
    }
    schemas |= {
        spec.name: pa.schema([(c, pa.int64()) for c in _get_key_columns(spec)])
        for spec in ORDER_MODEL
    }
    assert set(tables) <= set(schemas)
    for name, schema in schemas.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = pa.Table.from_pylist(list(tables.get(name, []))[part::3], schema)
            pq.write_table(rows, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def generate_dirty_tables(seed):
    """Generate all input tables with nulls, duplicate rows and IDs, extreme values, and hot keys (a third of the rows)."""
    rng = random.Random(seed)

    def skewed_id(n_ids):
        return rng.choices(
            [1, None, rng.randrange(n_ids), 2**40 + rng.randrange(3)], [33, 3, 60, 4]
        )[0]

    def inject_edge_cases(record):
        for column, edge_cases in _EDGE_CASE_VALUES.items():
            if column in record:
                edge_pct = (
                    60
                    if column
                    in ("first_name", "last_name", "address", "dob", "product_id")
                    else 22
                )
                record[column] = rng.choices(
                    [record[column], None, rng.choice(edge_cases)],
                    [98 - edge_pct, 2, edge_pct],
                )[0]
        return record

    def random_sale():
        return inject_edge_cases(sale(skewed_id(500), customer_id=skewed_id(400)))

    def random_customer():
        unknown_address = (
            dict.fromkeys(model.ADDRESS_KEY, "UNKNOWN") if rng.random() < 0.04 else {}
        )
        return inject_edge_cases(card(skewed_id(300))) | unknown_address

    def add_duplicates(rows):
        rows = [*rows, *rng.sample(rows, 15), *[rng.choice(rows)] * 40]
        return rng.sample(rows, len(rows))

    def generate_feed(make_record):
        events = add_duplicates(
            [(make_record(), rng.randrange(0, 240, 12)) for _ in range(250)]
        )
        ids = rng.sample(range(-50, 5000), len(events))
        return [
            make_feed_message(n, record, changed, rng.randrange(0, 240, 6))
            for n, (record, changed) in zip(ids, events)
        ]

    def generate_export(make_record):
        header = ",".join(make_record())
        lines = [
            header,
            header.upper(),
            header + " ",
            "",
            ",",
            header.replace(",", ";"),
        ]
        lines += [format_export_line(make_record()) for _ in range(120)]
        for malformed_field in _MALFORMED_FIELDS:
            for position in range(header.count(",") + 1):
                fields = format_export_fields(
                    sale(skewed_id(900))
                    if make_record is random_sale
                    else card(skewed_id(900))
                )
                lines.append(
                    ",".join(
                        [*fields[:position], malformed_field, *fields[position + 1 :]]
                    )
                )
        file_names = ["a.csv", "A.csv", "_b c+d%20~*.csv", "dir/ü=1.csv", "007", ""]
        return [
            {"file_name": rng.choice(file_names), "line": line}
            for line in add_duplicates(lines)
        ] + [
            {"file_name": "only_header.csv", "line": header},
            {"file_name": "only_blank.csv", "line": ""},
        ]

    def make_directory_entry(entry_id):
        return {
            "entry_id": entry_id,
            "street": rng.choice(
                ["Mill Lane"] * 6 + ["MILL LANE ", "Hill Lane", "Quay Road", "", None]
            ),
            "house_from": rng.choice([None, -3, *range(0, 60, 2)]),
            "house_to": rng.choice([None, 2147483647, *range(45)]),
            "postcode": rng.choice(["0042", "0042", "42", "", None]),
            "state": rng.choice(["North"] * 4 + ["South", None]),
            "country": rng.choice(["Arden"] * 5 + ["Brill"]),
        }

    def make_pair_label(pair_id):
        ids = {
            "customer_id_a": skewed_id(300) or 0,
            "customer_id_b": rng.randrange(300),
        }
        return {
            "pair_id": pair_id,
            **ids,
            "same_person": rng.choice([True, False, None]),
        }

    def generate_corrections(staged, make_record, make_valid_record):
        old_rows = add_duplicates(
            [
                rng.choice(staged) if rng.random() < 0.9 else make_record()
                for _ in range(300)
            ]
        )
        new_rows = [
            rng.choice(
                [old, make_record(), *[make_valid_record(rng.randrange(150, 700))] * 2]
            )
            for old in old_rows
        ]
        return [
            make_correction(n, old, new, rng.randrange(3))
            for n, (old, new) in enumerate(zip(old_rows, new_rows))
        ]

    tables = {
        "transaction_orig": add_duplicates([random_sale() for _ in range(400)]),
        "customer_orig": add_duplicates([random_customer() for _ in range(300)]),
        "transaction_feed": generate_feed(random_sale),
        "customer_feed": generate_feed(random_customer),
        "transaction_file": generate_export(random_sale),
        "customer_file": generate_export(random_customer),
        "address_directory": [
            make_directory_entry(entry_id) for entry_id in rng.sample(range(1000), 220)
        ],
        "customer_pair_reviews": [
            make_pair_label(pair_id) for pair_id in range(-5, 400)
        ],
        **{
            spec.name: [
                {c: skewed_id(30) for c in _get_key_columns(spec)} for _ in range(40)
            ]
            for spec in ORDER_MODEL
        },
    }
    return tables | {
        "transaction_deletions": generate_feed(
            lambda: {"transaction_id": skewed_id(500)}
        ),
        "customer_deletions": generate_feed(lambda: {"customer_id": skewed_id(400)}),
        "transaction_corrections": generate_corrections(
            tables["transaction_orig"], random_sale, sale
        ),
        "customer_corrections": generate_corrections(
            tables["customer_orig"], random_customer, card
        ),
    }


def _get_key_columns(spec):
    return list(
        dict.fromkeys([*spec.primary_key, *[fk.columns[0] for fk in spec.foreign_keys]])
    )
