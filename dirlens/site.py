"""The literals that tie the job to one directory site, gathered in one frozen profile."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    """Everything site-specific: where the directory lives and how its links look.

    base_url:        prepended to relative card hrefs and used to build frontier URLs
    item_marker:     substring of a raw href that marks a tool (card or detail) link
    category_marker: substring of a raw href that marks a category link on a card or page
    index_marker:    substring after which an index-page href holds the category slug
    brand_token:     social links holding it point back at the directory, not the tool
    referral_marker: substring of outbound "visit" links placed by the directory
    """

    base_url: str = "https://tooldex.example"
    item_marker: str = "/tool/"
    category_marker: str = "/ai-tools/"
    index_marker: str = "ai-tools/"
    brand_token: str = "tooldex"

    @property
    def referral_marker(self) -> str:
        return f"utm_source={self.brand_token}"


DEFAULT_SITE = SiteProfile()
