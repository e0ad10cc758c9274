"""Stateless, composable DataFrame transformations.

An `orders` argument needs the columns of `schemas.ORDER` that the operator uses. It can be the
booked order history, the warehouse fact table or any filtered subset of either.
"""
