"""Turn payment commands into keys, transactions and balanced lines.

A transfer or a hold opens a transaction. A hold parks the money in a suspense account until a settle
passes it on or a fail returns it; those two close the transaction.
"""
