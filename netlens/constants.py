"""Fixed identifiers of the monitored equipment and of the monitoring system.

These values must match what the routers and Zabbix templates emit.
"""

# Huawei SNMP OIDs, as walked with ``snmpwalk -On``.
OID_SESSION_LOGIN = "1.3.6.1.4.1.2011.5.2.1.15.1.3"      # subscriber login per session index
OID_SESSION_IP = "1.3.6.1.4.1.2011.5.2.1.15.1.15"        # subscriber IP address
OID_SESSION_VLAN = "1.3.6.1.4.1.2011.5.2.1.15.1.11"      # subscriber VLAN
OID_SESSION_TIME = "1.3.6.1.4.1.2011.5.2.1.16.1.18"      # connection time
OID_VLAN_PPPOE_TOTAL = "1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4"  # PPPoE sessions per VLAN index
OID_OPTICAL_RX = "1.3.6.1.4.1.2011.5.25.31.1.1.3.1.32"   # optical receive power, 0.01 dBm
OID_OPTICAL_TX = "1.3.6.1.4.1.2011.5.25.31.1.1.3.1.33"   # optical transmit power, 0.01 dBm
OID_IF_NAME = "1.3.6.1.2.1.31.1.1.1.1"                   # ifName
OID_IF_ALIAS = "1.3.6.1.2.1.31.1.1.1.18"                 # ifAlias
OID_ENT_PHYSICAL_NAME = "1.3.6.1.2.1.47.1.1.1.1.7"       # entPhysicalName


def walk_command(oid: str) -> str:
    """The collector's command text for a walk of ``oid``."""
    return f"snmpwalk -On {oid}"


CMD_LOGIN = walk_command(OID_SESSION_LOGIN)
CMD_IP = walk_command(OID_SESSION_IP)
CMD_VLAN = walk_command(OID_SESSION_VLAN)
CMD_TIME = walk_command(OID_SESSION_TIME)
CMD_VLAN_TOTAL = walk_command(OID_VLAN_PPPOE_TOTAL)
CMD_OPTICAL_RX = walk_command(OID_OPTICAL_RX)
CMD_OPTICAL_TX = walk_command(OID_OPTICAL_TX)
CMD_IF_NAME = walk_command(OID_IF_NAME)
CMD_IF_ALIAS = walk_command(OID_IF_ALIAS)
CMD_ENT_NAME = walk_command(OID_ENT_PHYSICAL_NAME)

# Huawei CLI command whose output carries the PPPoE ``TOTAL : n`` line.
CMD_PPPOE_STATISTICS = "display pppoe statistics interface GigabitEthernet 0/7/0"

# MikroTik RouterOS commands.
CMD_TERSE = "/interface pppoe-server print terse"
CMD_ACTIVE = "/ppp active print"
CMD_SERVERS = "/interface pppoe-server server print"

# Router name prefixes: Huawei routers are polled over SNMP, MikroTik over SSH.
HUAWEI_PREFIX = "hw-"
MIKROTIK_PREFIX = "mk-"

# Port-name fragments that mark a physical Ethernet port in ifName.
PHYSICAL_PORT_MARKERS = ("40GE", "100GE", "XG", "Gi", "25GE")

# MikroTik ``print terse`` key=value pair pattern; the last pair per key wins.
TERSE_PAIR_PATTERN = r"(\w+)=(<[^>]+>|\S+)"

# Alert text pattern that names the alerted Zabbix item.
ITEM_ID_PATTERN = r"Item ID:\s*(\d+)"

# Lines of ``/ppp active print`` starting with these are headers.
ACTIVE_HEADER_PREFIXES = ("Flags", "Columns", "#")

# Hours added to a sample's UTC clock for the traffic report's timestamp.
REPORT_SHIFT_HOURS = 3
