"""Names and declared schemas of the input tables, and a loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, used by the text readers and stream sources (which cannot infer them safely).
SCHEMAS = {
    "signals": "signal_id BIGINT, device_id STRING, epoch BIGINT, voltage INT, received_at TIMESTAMP",
    "loans": "loan_id BIGINT, funded_amnt INT, paid_amnt DOUBLE, addr_state STRING, workload_source STRING, "
             "timestamp TIMESTAMP",
    "loan_changes": "change_id BIGINT, batch_no INT, loan_id BIGINT, op STRING, funded_amnt INT, paid_amnt DOUBLE, "
                    "addr_state STRING, workload_source STRING, credit_score INT, changed_at TIMESTAMP",
    "incidents": "incident_number BIGINT, primary_situation STRING, arrival_dttm STRING, close_dttm STRING, "
                 "address STRING, battalion STRING, station_area STRING, suppression_units INT, "
                 "estimated_property_loss DOUBLE, narrative STRING",
    "fire_calls": "call_number BIGINT, unit_id STRING, incident_number BIGINT, call_type STRING, "
                  "orig_priority STRING, final_priority STRING, received_dttm STRING, remarks STRING",
    "taxi_trips": "trip_id BIGINT, pickup_datetime TIMESTAMP, dropoff_datetime TIMESTAMP, passenger_count INT, "
                  "trip_distance DOUBLE, pickup_zone INT, dropoff_zone INT, payment_type INT, fare_amount DOUBLE, "
                  "tip_amount DOUBLE, total_amount DOUBLE",
    "payment_types": "payment_type INT, payment_desc STRING",
    "flights": "flight_id BIGINT, flight_date DATE, carrier STRING, flight_number INT, origin STRING, dest STRING, "
               "dep_delay STRING, arr_delay STRING, distance INT, cancelled INT",
    "emissions": "report_id BIGINT, country STRING, year INT, sector STRING, co2_kt DOUBLE, population_k DOUBLE",
    "countries": "continent_name STRING, continent_code STRING, country_name STRING, "
                 "two_letter_country_code STRING, three_letter_country_code STRING, country_number INT",
    "students": "student_id STRING, name STRING, subjects ARRAY<STRING>, "
                "address STRUCT<street: STRING, house: BIGINT, city: STRING>, total_days_present BIGINT, "
                "total_days BIGINT, total_marks DOUBLE",
    "weather_days": "reading_id BIGINT, station_id STRING, day DATE, mnth INT, temp_max DOUBLE, temp_min DOUBLE, "
                    "hum DOUBLE, windspeed DOUBLE, rentals INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table from its Parquet file (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared table schema, in order."""
    names, depth, current = [], 0, ""
    for ch in SCHEMAS[name]:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(current.strip().split(" ")[0])
            current = ""
        else:
            current += ch
    names.append(current.strip().split(" ")[0])
    return names
