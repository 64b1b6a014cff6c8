"""Shared fixtures for trained models."""

import pytest

from canvass.llm.personal_data import train_span_model
from canvass.llm.personal_examples import generate_synthetic_examples
from canvass.llm.url_examples import generate_labelled_urls
from canvass.llm.urls import train_url_model


@pytest.fixture(scope="session")
def span_model(spark):
    return train_span_model(generate_synthetic_examples(spark))


@pytest.fixture(scope="session")
def url_model(spark):
    return train_url_model(generate_labelled_urls(spark))
