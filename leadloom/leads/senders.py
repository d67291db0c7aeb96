"""Built-in senders: one for a CRM's HTTP endpoint, and stubs for dry runs.

Each factory returns a closure, which Spark serializes by value and sends to the executors.
"""

import http.client
import json
import select
import time
import urllib.parse
from collections.abc import Mapping
from typing import Any

from leadloom.leads.delivery import HTTP_CREATED, Sender

HTTP_TOO_MANY_REQUESTS = 429


def http_sender(
    url: str,
    headers: Mapping[str, str] | None = None,
    timeout_seconds: float = 30,
    retries: int = 3,
    backoff_seconds: float = 1,
) -> Sender:
    """POST each payload to `url`, with the request key as its `Idempotency-Key`, over one connection per task.

    A throttled request is repeated up to `retries` times, after the seconds that the answer's `Retry-After` names or
    else after a pause that starts at `backoff_seconds` and doubles. No other request is ever repeated.
    """
    base_headers = {"Content-Type": "application/json", **(headers or {})}
    parsed_url = urllib.parse.urlsplit(url)
    idle_connections = []
    target = urllib.parse.urlunsplit(
        ("", "", parsed_url.path or "/", parsed_url.query, "")
    )

    def post(request: Mapping[str, Any]) -> tuple[int, str, str]:
        connection_class = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        connection = (
            idle_connections.pop()
            if idle_connections
            else connection_class(parsed_url.netloc, timeout=timeout_seconds)
        )
        if connection.sock and select.select([connection.sock], [], [], 0)[0]:
            # The CRM closed the idle connection. Close our end so the next request reconnects automatically.
            connection.close()
        request_headers = {**base_headers, "Idempotency-Key": request["request_key"]}
        connection.request("POST", target, request["payload"].encode(), request_headers)
        response = connection.getresponse()
        body = response.read().decode(errors="replace")
        idle_connections.append(connection)
        return response.status, body, response.getheader("Retry-After", "")

    def send(request: Mapping[str, Any]) -> tuple[int, str]:
        status, body, retry_after = post(request)
        for retry in range(retries):
            if status != HTTP_TOO_MANY_REQUESTS:
                break
            time.sleep(
                int(retry_after)
                if retry_after.isdecimal()
                else backoff_seconds * 2**retry
            )
            status, body, retry_after = post(request)
        return status, body

    return send


def accepting_crm() -> Sender:
    """Return a stub sender that reports every contact as created."""
    return lambda request: (HTTP_CREATED, None)


def validating_crm() -> Sender:
    """Return a stub sender that rejects contacts missing a profile link or first name, as the CRM would."""

    def send(request: Mapping[str, Any]) -> tuple[int, str | None]:
        contact = json.loads(request["payload"])["properties"]
        is_valid = contact["hs_linkedin_url"] is not None and contact["firstname"] != ""
        return (HTTP_CREATED, None) if is_valid else (400, "invalid")

    return send


def replaying_crm() -> Sender:
    """Return a stub sender that replays each request's `logged_status` and `logged_response`."""

    def send(request: Mapping[str, Any]) -> tuple[int, str | None]:
        if request["logged_status"] is None:
            raise TimeoutError("the recorded attempt got no answer")
        return request["logged_status"], request["logged_response"]

    return send
