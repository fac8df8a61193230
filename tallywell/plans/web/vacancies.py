"""Extract one record per vacancy page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    regexp_substr,
    translate,
    try_element_at,
    when,
)

from tallywell.functions.markup import Selector, select_all
from tallywell.functions.tags import get_first_attribute
from tallywell.functions.text import replace_text, strip, text_before
from tallywell.operators.quantiles import QUARTILES, quantiles
from tallywell.plans.web.pages import JOB_LISTS, parse_linked_pages
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

VACANCY_PREFIX = "https://jobs.example/job/"
FIELDS = ("title", "salary", "city", "description", "posted", "link")

SELECTORS = {
    "title": Selector("h1", "job-title"),
    "pay": Selector("span", "pay", inside=Selector("div", "pay-box")),
    "city": Selector("a", "city"),
    "employer": Selector("p", inside=Selector("div", "employer")),
    "body": Selector("p", inside=Selector("div", "job-body")),
    "posted": Selector("span", inside=Selector("p", "posted")),
}
# The pages' "before taxes" label and currency sign, and the placeholder for a missing field.
BEFORE_TAXES = "до вычета налогов"
CURRENCY = "₽"
MISSING = "No information"
_THOUSANDS_SEPARATORS = " \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def parse_vacancies(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the vacancy's ``FIELDS``."""
    text_fields = {
        "title": get("found.title", 0),
        "salary": strip(text_before(get("found.pay", 0), BEFORE_TAXES)),
        "city": coalesce(
            get("found.city", 0), try_element_at("found.employer", lit(-1))
        ),
        "description": get("found.body", 1),
        "posted": strip(replace_text(get("found.posted", 0), [(CURRENCY, "")])),
    }
    parsed = pages.withColumn("found", select_all("html", SELECTORS))
    link = get_first_attribute("html", "link", "href", having=("rel", "canonical"))
    records = parsed.withColumns({**text_fields, "link": link})
    return records.drop("html", "found").fillna(MISSING, list(text_fields))


def run_vacancy_extraction(inputs: Datasets, store: ResultStore) -> DataFrame:
    """Write and return one record per vacancy linked from a search result page."""
    records = parse_linked_pages(
        inputs.read("stored_pages"), JOB_LISTS, parse_vacancies
    )
    return store.save("vacancies", records)


def summarize_salary_by_city(records: DataFrame) -> DataFrame:
    """Compute each city's vacancy count, count with a stated salary, and exact salary quartiles."""
    digits = regexp_substr(
        translate("salary", _THOUSANDS_SEPARATORS, ""), lit("[0-9]+")
    )
    salary = when(col("salary").contains(CURRENCY), digits.cast("double"))
    counts = records.groupBy("city").agg(
        count("*").alias("vacancies"), count(salary).alias("with_pay")
    )
    probabilities = {
        f"{name}_pay": probability for name, probability in QUARTILES.items()
    }
    return counts.join(
        quantiles(records, ["city"], salary, probabilities), "city", "left"
    )
