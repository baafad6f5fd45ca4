"""URL helpers for vendor and service pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmbell.functions.text import SPACE_CLASS, ColumnOrName
from firmbell.settings import SERVICE_URL, VENDOR_DOMAIN

# Candidate hosts and page names for the vendor's release pages, in the order they are tried.
RELEASE_PAGE_HOSTS = ("www", "pg")
RELEASE_PAGE_NAMES = ("bios.html", "bios1.html")

# Replacements that convert Spark's form encoding to URL component encoding.
_FORM_TO_COMPONENT = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode text for use as a URL component."""
    encoded = F.url_encode(text)
    for form_encoded, component_encoded in _FORM_TO_COMPONENT.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(component_encoded))
    return encoded


def decode_component(text: Column) -> Column:
    """Percent-decode a query string component as UTF-8, treating '+' as a space. Invalid input is returned as is."""
    # Spark decodes invalid UTF-8 to U+FFFD, so mask any literal or encoded U+FFFD in the input before checking for it.
    has_invalid_utf8 = F.contains(
        F.try_url_decode(F.regexp_replace(text, r"(?i)%EF%BF%BD|\ufffd", "x")),
        F.lit("\ufffd"),
    )
    is_decodable = (
        ~F.regexp_like(text, F.lit("%(?![0-9A-Fa-f]{2})")) & ~has_invalid_utf8
    )
    return F.when(is_decodable, F.try_url_decode(text)).otherwise(text)


def unsubscribe_link(email: ColumnOrName) -> Column:
    """Build the unsubscribe URL for an email address."""
    return F.concat(F.lit(f"{SERVICE_URL}/unsubscribe?email="), percent_encode(email))


def confirm_link(subscriber_id: ColumnOrName) -> Column:
    """Build the signup confirmation URL for a subscriber."""
    return F.concat(F.lit(f"{SERVICE_URL}/confirm/"), percent_encode(subscriber_id))


def slug(model: ColumnOrName) -> Column:
    """Convert a product name to the vendor's URL slug by replacing whitespace with %20 and removing slashes."""
    return F.replace(F.regexp_replace(model, SPACE_CLASS, "%20"), F.lit("/"))


def _product_path(maker: ColumnOrName, model: ColumnOrName) -> Column:
    return F.concat(F.lit("/mb/"), F.lower(maker), F.lit("/"), slug(model))


def product_url(maker: ColumnOrName, model: ColumnOrName) -> Column:
    """Build the URL of the vendor's product page."""
    return F.concat(F.lit(f"https://{VENDOR_DOMAIN}"), _product_path(maker, model))


def image_link(model: ColumnOrName) -> Column:
    """Build the URL of the vendor's product image."""
    return F.concat(
        F.lit(f"https://www.{VENDOR_DOMAIN}/mb/photo/"),
        F.replace(model, F.lit("/")),
        F.lit(".png"),
    )


def release_page_urls(maker: ColumnOrName, model: ColumnOrName) -> Column:
    """Build an array of candidate URLs for the product's release page, most likely first."""
    path = _product_path(maker, model)
    return F.array(
        *(
            F.concat(F.lit(f"https://{host}.{VENDOR_DOMAIN}"), path, F.lit(f"/{page}"))
            for host in RELEASE_PAGE_HOSTS
            for page in RELEASE_PAGE_NAMES
        )
    )
