"""HTTP client for a shop's live feed: authentication, retries and pagination. Each client is scoped to a Spark task."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, urlencode
from xml.sax.saxutils import escape

from orderloom.sources.json_feed import count_stubs, parse_object
from orderloom.sources.xml_feed import count_orders, parse_page

TIMEOUT_SECONDS = 30
MAX_ATTEMPTS = 4

# HTTP status codes for rate limiting or transient server errors, and for an expired token.
RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
UNAUTHORISED = 401


class Request(NamedTuple):
    """An HTTP request: POST if it has a body, otherwise GET."""

    url: str
    headers: Mapping[str, str]
    body: str | None = None


class FeedError(RuntimeError):
    """Raised when a feed rejects a request or retries are exhausted. The message never contains credentials."""


def send_over_http(request: Request) -> tuple[int, str]:
    """Send `request` and return the response status and body. Headers are not forwarded on redirects."""
    http_request = urllib.request.Request(
        request.url, request.body and request.body.encode()
    )
    for name, value in request.headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class FeedAccess:
    """Connection settings for the feeds.

    `account` is called on the executors with a shop name, so secrets never appear in a table or query plan. It returns
    `api_url` and `api_key` for an XML shop, and `api_url`, `token_url`, `client_id` and `client_secret` for
    a JSON shop.
    """

    account: Callable[[str], Mapping[str, str]]
    send: Callable[[Request], tuple[int, str]] = send_over_http
    page_sizes: Mapping[str, int] = field(
        default_factory=lambda: {"xml": 500, "json": 200}
    )
    connections_per_shop: int = 4
    attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 1.0
    time_zone: str = "Europe/Budapest"


def count_entries(feed: str, body: str | None) -> int | None:
    """Count the orders in a response body, or return None if it is malformed or an error response."""
    return count_orders(body) if feed == "xml" else count_stubs(body)


def extract_token(feed: str, body: str | None) -> str:
    """Return the token from a login response, or an empty string if there is none."""
    if feed == "xml":
        token = None if (root := parse_page(body)) is None else root.findtext("Token")
    else:
        token = (parse_object(body) or {}).get("access_token")
    return token.strip() if type(token) is str else ""


def _build_xml_request(url: str, **params: object) -> Request:
    body = "".join(
        f"<{name}>{escape(str(value))}</{name}>" for name, value in params.items()
    )
    return Request(url, {"Content-Type": "application/xml"}, f"<Params>{body}</Params>")


class FeedClient:
    """Client for one shop's feed. Authenticates on the first request and again when the token expires."""

    def __init__(self, access: FeedAccess, shop: str, feed: str):
        self.access, self.feed = access, feed
        try:
            self._account = access.account(shop)
        except (OSError, LookupError, ValueError) as error:
            raise FeedError(f"no usable account ({type(error).__name__})") from None
        self._authorisation: str | None = None

    def pages(self, day: date) -> Iterator[str]:
        """Yield the body of each page of orders for `day`, stopping after the first page that is not full."""
        page_size = self.access.page_sizes[self.feed]
        previous_body = None
        for page_no in count():
            body = self._call(self._page_request(day, page_no, page_size))
            if body == previous_body:
                raise FeedError("the feed ignores paging")
            yield body
            if count_entries(self.feed, body) < page_size:
                return
            previous_body = body

    def resource(self, resource_type: str, resource_id: str) -> str:
        """Fetch the body of a single `orders` or `customerGroups` resource from a JSON feed."""
        return self._call(
            self._json_request(f"{resource_type}/{quote(resource_id, safe='')}")
        )

    def _json_request(self, path: str) -> Request:
        return Request(
            f"{self._account['api_url']}/{path}", {"Accept": "application/json"}
        )

    def _page_request(self, day: date, page_no: int, page_size: int) -> Request:
        if self.feed == "xml":
            url = f"{self._account['api_url']}/getOrder"
            date_str = f"{day:%Y.%m.%d}"
            return _build_xml_request(
                url,
                DateStart=date_str,
                DateEnd=date_str,
                LimitNum=page_size,
                LimitStart=page_no * page_size,
            )
        date_range = {
            "createdAtMin": f"{day}T00:00:00",
            "createdAtMax": f"{day}T23:59:59",
        }
        return self._json_request(
            "orders?"
            + urlencode({"page": page_no, "limit": page_size, "full": 0, **date_range})
        )

    def _log_in(self) -> str:
        account = self._account
        if self.feed == "xml":
            login_request = _build_xml_request(
                f"{account['api_url']}/login", ApiKey=account["api_key"]
            )
        else:
            credentials = {key: account[key] for key in ("client_id", "client_secret")}
            payload = json.dumps({"grant_type": "client_credentials", **credentials})
            login_request = Request(
                account["token_url"], {"Content-Type": "application/json"}, payload
            )
        if not (
            token := extract_token(self.feed, self._call(login_request, signed=False))
        ):
            raise FeedError("the login gave no token")
        return f"Bearer {token}"

    def _call(self, request: Request, *, signed: bool = True) -> str:
        for attempt in range(self.access.attempts):
            time.sleep(
                self.access.first_pause_seconds * 2 ** (attempt - 1) if attempt else 0
            )
            if signed:
                self._authorisation = self._authorisation or self._log_in()
                request = request._replace(
                    headers={**request.headers, "Authorization": self._authorisation}
                )
            try:
                status, body = self.access.send(request)
            except (OSError, HTTPException) as error:
                failure_reason = type(error).__name__
                continue
            if status == 200:
                if not signed or count_entries(self.feed, body) is not None:
                    return body
                failure_reason = "an unreadable answer"
                continue
            failure_reason = f"status {status}"
            if status == UNAUTHORISED and signed:
                self._authorisation = None
            elif status not in RETRYABLE_STATUS_CODES:
                raise FeedError(failure_reason)
        raise FeedError(
            f"{failure_reason} on the last of {self.access.attempts} attempts"
        )
