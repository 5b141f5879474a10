"""Registry of streaming jobs, keyed by name."""

from stallbook.streaming.listings import ItemDays, ItemUpdates
from stallbook.streaming.orders import OrderStates, TopSellers
from stallbook.streaming.purchases import (
    BuyerSessions,
    HourlyDemand,
    OrderPlacement,
    PurchaseDecisions,
    StaleQuotes,
)
from stallbook.streaming.signups import Signups

STREAM_JOBS = {
    job.name: job
    for job in (
        OrderPlacement,
        PurchaseDecisions,
        HourlyDemand,
        BuyerSessions,
        StaleQuotes,
        ItemUpdates,
        ItemDays,
        TopSellers,
        OrderStates,
        Signups,
    )
}
