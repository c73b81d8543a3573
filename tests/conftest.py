import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.operators import bronze
from orderloom.plans.inputs import Masters
from orderloom.session import build_session
from orderloom.sources.schemas import CUSTOMERS, PRODUCTS
from orderloom.sources.storage import checkpointed
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Python workers need to import the fake clients and senders defined in the tests.
    search_path = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def masters(spark: SparkSession) -> Masters:
    """Build the customer and product dimension tables from the sample rows."""
    return Masters(
        checkpointed(
            bronze.dim_customers(
                samples.create_dataframe(spark, CUSTOMERS, samples.CUSTOMER_ROWS)
            )
        ),
        checkpointed(
            bronze.dim_products(
                samples.create_dataframe(spark, PRODUCTS, samples.PRODUCT_ROWS)
            )
        ),
    )
