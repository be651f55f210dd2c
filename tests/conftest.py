import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="orderlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="orderlens-case-")


# A valid order payload; made up for the tests.
VALID_ORDER = {
    "event_id": "EVT-1",
    "event_type": "ORDER_PLACED",
    "order_id": "ORD-1001",
    "customer_id": "CUST-146",
    "product_id": "PROD-90",
    "product_category": "Books",
    "quantity": 2,
    "unit_price": 12.31,
    "total_amount": 24.62,
    "payment_method": "CARD",
    "payment_status": "SUCCESS",
    "shipping_city": "Boston",
    "shipping_state": "MA",
    "event_timestamp": "2024-01-01 00:00:01",
}


def order_json(**changes) -> str:
    body = dict(VALID_ORDER)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def envelope_df(spark, payloads, start_offset=0, partition=0, timestamps=None):
    """Envelope rows for the given payload texts (None for a null value)."""
    import datetime as dt

    from orderlens.schema import ENVELOPE_SCHEMA

    base = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, p in enumerate(payloads):
        ts = timestamps[i] if timestamps else base + dt.timedelta(seconds=i)
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((None, value, "orders", partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
