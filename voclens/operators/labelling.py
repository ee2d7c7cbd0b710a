"""Labelling new feedback by calling a language model, at most three tries per text.

``label_with_model`` runs inside Spark tasks through ``mapInPandas``: each
task builds one backend client, sends one prompt per row (a few at a time) and validates the
reply in Python with the same rules as the native validator, retrying on
an invalid reply or a transport error with a short linear backoff (none
after the last attempt). Rows are spread over ``partitions`` tasks, which
bounds the number of concurrent requests.

Model calls are side effects: write the result once (for example with the
ingest, which stages it) rather than evaluating the DataFrame twice, and
leave speculative execution off for this job. Task retries can repeat
calls, so calls are at-least-once.
"""

import json
import os
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voclens.plans.incoming import PROMPT_HEAD, PROMPT_TAIL
from voclens.schema import CATEGORIES, MAX_ATTEMPTS, MAX_SUMMARY_CHARS, SENTIMENTS, URGENCIES

# complete(prompt, row) -> reply text; ``row`` holds the input row's columns
# (a backend may use the id as a request or idempotency key).
Complete = Callable[[str, dict], str]
BackendFactory = Callable[[], Complete]

LABEL_OUTPUT = (
    "id long, sentiment string, category string, issue_summary string, urgency string, "
    "attempts int, last_error string"
)

# The whitespace Python's str.strip() removes (see functions.text.WHITESPACE_CLASS).
_WS = "".join(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def _strip(s: str) -> str:
    return s.strip(_WS)


def _no_constants(name: str) -> Any:
    raise ValueError(f"not standard JSON: {name}")


def validate_reply_text(reply: str | None) -> tuple[dict | None, str | None]:
    """(labels, None) for a valid reply, else (None, reason). Python twin of
    the native validator, used inside tasks to decide whether to retry."""
    if reply is None:
        return None, "empty reply"
    text = _strip(_strip(reply).removeprefix("```json").removeprefix("```").removesuffix("```"))
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError) as e:
        return None, f"not JSON: {e}"
    if not isinstance(value, dict):
        return None, "not an object"
    labels = {k: value.get(k) for k in ("sentiment", "category", "issue_summary", "urgency")}
    for key, allowed in (("sentiment", SENTIMENTS), ("category", CATEGORIES), ("urgency", URGENCIES)):
        if not isinstance(labels[key], str) or labels[key] not in allowed:
            return None, f"bad {key}"
    summary = labels["issue_summary"]
    if not isinstance(summary, str) or len(summary) > MAX_SUMMARY_CHARS:
        return None, "bad issue_summary"
    return labels, None


def label_with_model(
    rows: DataFrame,
    backend_factory: BackendFactory,
    partitions: int | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    backoff_seconds: float = 1.0,
    concurrency: int = 4,
) -> DataFrame:
    """Label ``rows`` (id, text, and any extra columns for the backend).

    Returns id, the four labels (NULL when every attempt failed), the
    number of attempts made and the last error. Each task keeps up to
    ``concurrency`` requests in flight, so the request rate is bounded by
    ``partitions * concurrency``; the backend must be safe to call from
    several threads.
    """
    prompts = rows.withColumn("_prompt", F.concat(F.lit(PROMPT_HEAD), F.col("text"), F.lit(PROMPT_TAIL)))
    if partitions:
        prompts = prompts.repartition(partitions)
    columns = [c.split()[0] for c in LABEL_OUTPUT.split(", ")]

    def label_one(complete: Complete, row: dict) -> dict:
        labels, error, attempt = None, None, 0
        for attempt in range(1, max_attempts + 1):
            try:
                labels, error = validate_reply_text(complete(row["_prompt"], row))
            except Exception as e:
                labels, error = None, f"call failed: {e}"
            if labels is not None:
                break
            if attempt < max_attempts and backoff_seconds:
                time.sleep(backoff_seconds * attempt)
        labels = labels or {}
        return {
            "id": row["id"],
            "sentiment": labels.get("sentiment"),
            "category": labels.get("category"),
            "issue_summary": labels.get("issue_summary"),
            "urgency": labels.get("urgency"),
            "attempts": attempt,
            "last_error": None if labels else error,
        }

    def run(batches):
        complete = backend_factory()
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                out = list(pool.map(lambda row: label_one(complete, row), pdf.to_dict("records")))
                yield pd.DataFrame(out, columns=columns)

    return prompts.mapInPandas(run, LABEL_OUTPUT)


def model_labeller(backend_factory: BackendFactory, partitions: int | None = None, backoff_seconds: float = 1.0,
                   concurrency: int = 4):
    """An ingest labeller that calls the model for every row to append."""

    def label(rows: DataFrame) -> DataFrame:
        out = label_with_model(rows, backend_factory, partitions=partitions, backoff_seconds=backoff_seconds,
                               concurrency=concurrency)
        return out.where(F.col("sentiment").isNotNull()).select(
            "id", "sentiment", "category", "issue_summary", "urgency"
        )

    return label


class ChatCompletionsBackend:
    """Factory for an OpenAI-compatible chat-completions endpoint.

    The API key is read from the executor's environment variable
    ``key_env`` when the client is built, so it never enters a plan.
    """

    def __init__(self, base_url: str, model: str, key_env: str, temperature: float = 0.2, max_tokens: int = 300,
                 timeout_seconds: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.model = model
        self.key_env = key_env
        self.temperature = temperature
        self.max_tokens = max_tokens
        self.timeout_seconds = timeout_seconds

    def __call__(self) -> Complete:
        key = os.environ.get(self.key_env, "")
        url = f"{self.base_url}/chat/completions"

        def complete(prompt: str, row: dict) -> str:
            body = {
                "model": self.model,
                "temperature": self.temperature,
                "max_tokens": self.max_tokens,
                "messages": [{"role": "user", "content": prompt}],
            }
            request = urllib.request.Request(
                url,
                data=json.dumps(body).encode("utf-8"),
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {key}"},
            )
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
                payload = json.loads(response.read().decode("utf-8"))
            return payload["choices"][0]["message"]["content"]

        return complete
