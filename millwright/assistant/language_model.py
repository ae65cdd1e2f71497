"""Call a language model from Spark executors with bounded concurrency and retries."""

import json
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from pkgutil import resolve_name
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from millwright.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a prompt and returns the reply.
LanguageModel = Callable[[str], str]

# The model is set in the Spark config as either a chat-completions endpoint URL or `package.module:function`.
MODEL_SETTING = "spark.millwright.languageModel"
MODEL_NAME_SETTING = "spark.millwright.languageModelName"
CONNECTIONS_SETTING = "spark.millwright.languageModelConnections"

# The API key is read from the executor environment, so it never appears in a query plan or serialized task.
API_KEY_ENV_VAR = "MILLWRIGHT_MODEL_KEY"


class CallLimits(NamedTuple):
    """Concurrency and retry limits for model calls. Retries use exponential backoff, doubling the delay each time.

    Every prompt is sent. After `failures_in_a_row` consecutive prompts fail, each gets a single attempt, delayed by
    `first_pause_seconds`, until one succeeds. This keeps an outage from stalling the job or overloading the model.
    """

    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 0.5
    failures_in_a_row: int = 10
    questions_per_save: int = 10_000


def create_chat_client(
    url: str, model_name: str, timeout_seconds: float = 60
) -> LanguageModel:
    """Create a client for an HTTP endpoint that accepts the standard chat-completions JSON format."""

    def request_completion(prompt: str) -> str:
        body = {
            "model": model_name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return request_completion


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Return the language model set in the Spark config, or None if there is none."""
    model_ref = spark.conf.get(MODEL_SETTING, None)
    if model_ref and model_ref.startswith(("https://", "http://")):
        return create_chat_client(model_ref, spark.conf.get(MODEL_NAME_SETTING))
    return resolve_name(model_ref) if model_ref else None


def get_configured_limits(spark: SparkSession) -> CallLimits:
    """Return the default limits, using the connection count from the Spark config if set."""
    return CallLimits(
        connections=int(
            spark.conf.get(CONNECTIONS_SETTING, str(CallLimits().connections))
        )
    )


def ask(
    prompts: DataFrame, model: LanguageModel, limits: CallLimits = CallLimits()
) -> DataFrame:
    """Replace each row's `prompt` with the model's `reply`, or with an `error` if no reply was obtained.

    Replies are materialized eagerly because calls cost money and could differ if a lost partition were recomputed.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection = _Connection(model, limits)
        for batch in batches:
            results = pd.DataFrame(
                map(connection.ask, batch.pop("prompt")), columns=["reply", "error"]
            )
            yield batch.join(results)

    schema = prompts.drop("prompt").schema.add("reply", "string").add("error", "string")
    return materialize(
        prompts.repartition(limits.connections, "prompt").mapInPandas(
            process_partition, schema
        )
    )


class _Connection:
    """Per-task model client that retries calls and tracks consecutive failures."""

    def __init__(self, model: LanguageModel, limits: CallLimits):
        self.model = model
        self.limits = limits
        self.failures = 0

    def ask(self, prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = self._with_retries(prompt).strip()
        except Exception as error:
            self.failures += 1
            return None, repr(error)
        self.failures = 0
        return (reply, None) if reply else (None, "empty reply")

    def _with_retries(self, prompt: str) -> str:
        if self.failures >= self.limits.failures_in_a_row:
            time.sleep(self.limits.first_pause_seconds)
            return self.model(prompt)
        for attempt in range(self.limits.attempts - 1):
            try:
                return self.model(prompt)
            except OSError:
                time.sleep(self.limits.first_pause_seconds * 2**attempt)
        return self.model(prompt)
