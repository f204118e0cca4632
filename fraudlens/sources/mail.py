"""Email delivery over SMTP."""

import smtplib
import ssl
from collections.abc import Mapping
from dataclasses import dataclass, field
from email.message import EmailMessage
from typing import Any


@dataclass
class MailSender:
    """Sends email over SMTP with STARTTLS. Each task gets a copy, which logs in once and reuses the connection."""

    host: str
    from_address: str
    username: str
    password: str = field(repr=False)
    port: int = 587
    timeout_seconds: float = 30.0
    _connection: smtplib.SMTP | None = field(default=None, init=False, repr=False)

    def __call__(self, message: Mapping[str, Any]) -> None:
        if "@" not in (message["recipient"] or ""):
            raise ValueError("no usable address")
        email_message = EmailMessage()
        email_message["From"] = self.from_address
        email_message["To"] = message["recipient"]
        email_message["Subject"] = message["subject"]
        # Keep the Message-ID stable across retries so mailboxes can deduplicate repeated deliveries.
        email_message["Message-ID"] = f"<{message['message_key']}@{self.host}>"
        email_message.set_content(message["body"], subtype="html")
        try:
            self._connected().send_message(email_message)
        except smtplib.SMTPServerDisconnected:
            self._connection = None
            self._connected().send_message(email_message)

    def _connected(self) -> smtplib.SMTP:
        if self._connection is None:
            connection = smtplib.SMTP(
                self.host, self.port, timeout=self.timeout_seconds
            )
            connection.starttls(context=ssl.create_default_context())
            connection.login(self.username, self.password)
            self._connection = connection
        return self._connection
